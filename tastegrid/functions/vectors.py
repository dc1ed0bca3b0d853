"""Column expressions on ``array<double>`` vectors.

Sums are unrolled component by component. Unlike ``zip_with`` and ``aggregate``, this keeps them
inside whole-stage code generation. Columns are passed by name.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def vector_row_bytes(width: int) -> int:
    """Estimate the size in bytes of a row with an id and a vector, for broadcast checks."""
    return 40 + 8 * width


def build_vector(template: str, width: int) -> Column:
    """Build a vector by substituting each component index for ``{j}`` in the SQL ``template``."""
    return expr(f"array({', '.join(template.format(j=j) for j in range(width))})")


def is_valid_vector(vector_col: str, width: int) -> Column:
    """Check whether a vector has exactly ``width`` finite values. The result is never null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    return expr(f"""coalesce(
            size({vector_col}) = {width}
            AND NOT array_contains({vector_col}, double('NaN'))
            AND array_min({vector_col}) > double('-Infinity')
            AND array_max({vector_col}) < double('Infinity'),
            false)""")


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product, or null if either vector is null."""
    return expr(" + ".join(f"{left}[{j}] * {right}[{j}]" for j in range(width)))


def multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a small matrix of finite values."""
    columns = map(enumerate, matrix.T.tolist())
    sums = (
        " + ".join(f"{vector_col}[{j}] * {value!r}D" for j, value in column)
        for column in columns
    )
    return expr(f"array({', '.join(sums)})")


def distance(left: str, right: str, width: int) -> Column:
    """Return the Euclidean distance."""
    return sqrt(
        expr(" + ".join(f"pow({left}[{j}] - {right}[{j}], 2)" for j in range(width)))
    )


def hashed_uniform(id_col: str, side: str, rank: int, seed: int) -> Column:
    """Generate uniform values in [0, 1) that depend only on the seed, side, id and component.

    Component j is the first 32 bits of the MD5 of ``seed:side:id:j``. Unlike ``rand``, this is
    deterministic across partitionings and task retries.
    """
    digest = f"md5(concat('{seed}:{side}:', {id_col}, ':{{j}}'))"
    return build_vector(f"double(conv(left({digest}, 8), 16, 10)) / {2**32}D", rank)
