"""Order-independent table comparison with a floating-point tolerance."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def _to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(_flatten(row)) for row in rows]


def _flatten(value):
    value = value.tolist() if hasattr(value, "tolist") else value
    value = list(value.values()) if isinstance(value, dict) else value
    if isinstance(value, (list, tuple)):
        yield len(value)
        for element in value:
            yield from _flatten(element)
    else:
        yield "NaN" if value != value else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two tables or lists of tuples contain the same multiset of rows."""
    actual = sorted(_to_tuples(actual), key=_sort_key)
    expected = sorted(_to_tuples(expected), key=_sort_key)
    assert len(actual) == len(expected)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b and type(a) is type(b)

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        )
