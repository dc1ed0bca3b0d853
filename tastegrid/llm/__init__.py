"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, every input row yields one output row even if it is a duplicate or has a null id,
and empty input yields empty output. Other columns are never read, regardless of their names;
operators that return the documents themselves pass those columns through unchanged.
"""
