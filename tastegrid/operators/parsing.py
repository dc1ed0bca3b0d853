"""Parse text lines into typed ratings. Every function expects a ``raw_line`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    expr,
    format_string,
    lit,
    replace,
    when,
)

from tastegrid.functions.lines import (
    BYTE_ORDER_MARK,
    HEADER,
    is_malformed,
    is_rating,
    normalize_line,
    parse_rating_fields,
    rejection_reason,
)

_RAW_LINE_COLUMN = "raw_line"


def count_lines(lines: DataFrame) -> DataFrame:
    """Return one row with ``n_lines``, including headers and malformed lines."""
    return lines.agg(count("*").alias("n_lines"))


def drop_header(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Remove every line that equals the header, regardless of its position.

    Concatenated files repeat their header and exported files have none, so skipping each file's
    first line would be wrong.
    """
    return lines.filter(col(_RAW_LINE_COLUMN) != header)


def parse_ratings(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse ``raw_line`` into ``user_id``, ``item_id``, ``rating`` and ``ts``, and drop it.

    Headers are skipped. If ``strict``, a malformed line fails the job with an error that quotes
    the line; otherwise it is skipped.
    """
    predicate = is_rating(_RAW_LINE_COLUMN)
    if strict:
        # Assert inside the filter so that the check runs even if all parsed columns are pruned.
        message = format_string(
            "not a rating (%s): '%s'",
            rejection_reason(_RAW_LINE_COLUMN),
            _RAW_LINE_COLUMN,
        )
        predicate = assert_true(predicate, message).isNull()
    passthrough_cols = [name for name in lines.columns if name != _RAW_LINE_COLUMN]
    return (
        drop_header(lines)
        .filter(predicate)
        .select(*passthrough_cols, *parse_rating_fields(_RAW_LINE_COLUMN))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither a header nor a rating, with a rejection ``reason``."""
    return lines.filter(is_malformed(_RAW_LINE_COLUMN)).withColumn(
        "reason", rejection_reason(_RAW_LINE_COLUMN)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` ("header", "rating" or "bad") and the four parsed rating fields.

    ``raw_line`` is kept only for bad lines, so the result is small enough to persist.
    """
    kind = when(col(_RAW_LINE_COLUMN) == HEADER, "header").when(
        is_rating(_RAW_LINE_COLUMN), "rating"
    )
    classified = lines.select(
        "*", kind.otherwise("bad").alias("kind"), *parse_rating_fields(_RAW_LINE_COLUMN)
    )
    return classified.withColumn(
        _RAW_LINE_COLUMN, when(col("kind") == "bad", col(_RAW_LINE_COLUMN))
    )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for valid or repairable lines, the four rating fields.

    Byte-order marks are ignored. A line is "valid" if it parses as is, "repaired" if it parses
    after normalizing separators and quotes, "header" if the normalized line matches the header
    case-insensitively, and "bad" otherwise. Only bad lines keep ``raw_line`` and get a ``reason``.
    """
    lines = lines.withColumn("bare", replace(_RAW_LINE_COLUMN, lit(BYTE_ORDER_MARK)))
    lines = lines.withColumn("is_valid", is_rating("bare"))
    lines = lines.withColumn(
        "best", when(lines.is_valid, lines.bare).otherwise(normalize_line("bare"))
    )
    status = (
        when(col("is_valid"), "valid")
        .when(is_rating("best"), "repaired")
        .when(col("best").rlike(rf"(?i)\A{HEADER}\z"), "header")
        .otherwise("bad")
    )
    is_rejected = col("status") == "bad"
    is_parsable = col("status").isin("valid", "repaired")
    classified = lines.withColumn("status", status).withColumns(
        {
            _RAW_LINE_COLUMN: when(is_rejected, col(_RAW_LINE_COLUMN)),
            "reason": when(is_rejected, rejection_reason("best")),
            "best": when(is_parsable, col("best")),
        }
    )
    return classified.select("*", *parse_rating_fields("best")).drop(
        "bare", "is_valid", "best"
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count each file's numbered lines by kind and flag whether a strict load would accept it.

    Accepts either raw lines or the output of :func:`classify_lines`.
    """
    classified = lines if "kind" in lines.columns else classify_lines(lines)
    return classified.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        expr("count_if(kind = 'header') AS n_headers"),
        expr("count_if(kind = 'rating') AS n_ratings"),
        expr("count_if(kind = 'bad') AS n_bad"),
        expr("min(line_no) FILTER (WHERE kind = 'bad') AS first_bad_line_no"),
        expr("count_if(kind = 'bad') = 0 AS accepted"),
    )
