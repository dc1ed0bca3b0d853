"""End-to-end jobs composed from the operators.

``files`` contains the jobs that read text files from a path. In every other module, a job is a
function of ``(spark, data_dir)`` that reads the tables in that folder and returns a DataFrame. Jobs
that write data also take an ``output`` folder, which defaults to a new folder in shared storage.

Where a job can be expressed in plain SQL, a ``*_SQL`` constant next to it holds the equivalent
DuckDB query. The query serves as a specification, and the tests compare the two results.
"""
