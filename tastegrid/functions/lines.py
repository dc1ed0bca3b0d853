"""Column expressions that parse and format rating and prediction lines.

``line_col`` is the name of the column that holds the text line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    regexp_replace,
    split,
    transform,
    trim,
)

# File formats: the optional header, the output line ending, and the layout of a saved prediction.
HEADER = "userId,movieId,rating,timestamp"
LINE_END = "\r\n"
PREDICTION_FORMAT = "((%s,%s),(%s,%s))"
# The byte order mark and field delimiters found in exports from other tools.
BYTE_ORDER_MARK = "\ufeff"
SEPARATORS = ",|\t|::"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_QUOTED_FIELD = r'\A"([^ ]*)"\z'

# Fast path: nearly every line matches this and cannot overflow, so it skips per-field validation.
_PLAIN_RATING = r"\A[0-9]{1,18},[0-9]{1,18},[0-9]\.[0-9],[0-9]{1,18}\z"


def _split_fields(line_col: str) -> list[str]:
    return [
        f"trim(get(split({line_col}, ',', 5), {position}))" for position in range(4)
    ]


def _is_integer(field: str) -> str:
    return f"({field} RLIKE r'{_INTEGER}' AND try_cast({field} AS long) IS NOT NULL)"


def _is_finite_decimal(field: str) -> str:
    return f"({field} RLIKE r'{_DECIMAL}' AND abs(try_cast({field} AS double)) < double('Inf'))"


def _cast_fields(line_col: str, **schema: str) -> list[Column]:
    field_specs = zip(_split_fields(line_col), schema.items(), strict=True)
    return [
        expr(f"try_cast({field} AS {dtype}) AS {name}")
        for field, (name, dtype) in field_specs
    ]


def rejection_reason(line_col: str) -> Column:
    """Return the first validation error for a line, or null if it is a valid rating."""
    user, item, rating, ts = _split_fields(line_col)
    return expr(f"""CASE
            WHEN trim({line_col}) = '' THEN 'blank'
            WHEN {ts} IS NULL THEN 'too_few_fields'
            WHEN NOT {_is_integer(user)} THEN 'bad_user'
            WHEN NOT {_is_integer(item)} THEN 'bad_item'
            WHEN NOT {_is_finite_decimal(rating)} THEN 'bad_rating'
            WHEN NOT {_is_integer(ts)} THEN 'bad_ts'
        END""")


def is_rating(line_col: str) -> Column:
    """Check whether the first four fields are integer, integer, finite decimal and integer."""
    return col(line_col).rlike(_PLAIN_RATING) | rejection_reason(line_col).isNull()


def is_malformed(line_col: str) -> Column:
    """Check whether a line is neither a valid rating nor the exact header."""
    return (col(line_col) != HEADER) & ~is_rating(line_col)


def parse_rating_fields(line_col: str) -> list[Column]:
    """Parse a line that passes :func:`is_rating` into four typed columns."""
    return _cast_fields(
        line_col, user_id="long", item_id="long", rating="double", ts="long"
    )


def normalize_line(line_col: str) -> Column:
    """Replace all :data:`SEPARATORS` with commas, then trim and unquote each field.

    A field with padding inside its quotes stays quoted, as it is neither a number nor a column name.
    """
    fields = split(line_col, SEPARATORS)
    unquoted = transform(
        fields, lambda field: regexp_replace(trim(field), _QUOTED_FIELD, "$1")
    )
    return array_join(unquoted, ",")


def format_rating_line() -> Column:
    """Format a rating as ``user,item,rating,ts``, with enough precision to round-trip exactly."""
    return concat_ws(",", "user_id", "item_id", "rating", "ts")


def format_prediction_line() -> Column:
    """Format a scored rating as ``((user,item),(rating,prediction))``."""
    return format_string(
        PREDICTION_FORMAT, "user_id", "item_id", "rating", "prediction"
    )


def parse_prediction_fields(line_col: str) -> list[Column]:
    """Parse a line produced by :func:`format_prediction_line` into four typed columns."""
    without_parens = f"replace(replace({line_col}, '('), ')')"
    return _cast_fields(
        without_parens,
        user_id="long",
        item_id="long",
        rating="double",
        prediction="double",
    )
