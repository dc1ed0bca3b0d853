"""Text file readers and writers for ratings and predictions."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)

from tastegrid.functions.lines import (
    BYTE_ORDER_MARK,
    LINE_END,
    parse_prediction_fields,
    format_prediction_line,
    format_rating_line,
)
from tastegrid.settings import configured, group_rows

# One open writer per output partition avoids a sort. Past this limit, a task sorts remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def _url_decode_path(encoded_path: Column) -> Column:
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _extract_file_name(path: Column) -> Column:
    """Extract the file name, or ``<name>`` for parts under a ``file_name=<name>`` directory."""
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    name = when(path.contains("/file_name="), _url_decode_path(partition_value))
    return _url_decode_path(name.otherwise(substring_index(path, "/", -1))).alias(
        "file_name"
    )


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``(file_name, raw_line)`` from a text stream."""
    return text_df.select(
        _extract_file_name(col("_metadata.file_path")), col("value").alias("raw_line")
    )


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Select the file ``path``, ``split`` offset and ``raw_line`` from a text scan or stream."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "value AS raw_line",
    )


def with_serial_ids(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` id that is consecutive within each split. Must run before any shuffle."""
    return lines.withColumn("serial", monotonically_increasing_id())


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines under ``path`` with their file path, split and serial id."""
    return with_serial_ids(
        with_file_split(spark.read.text(path, recursiveFileLookup=True))
    )


def min_scan_partitions(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager:
    """Return a context manager in which file scans use at least ``partitions`` splits."""
    scan_conf = {
        "spark.sql.files.minPartitionNum": partitions,
        "spark.sql.files.openCostInBytes": 1,
    }
    return configured(spark, scan_conf) if partitions else nullcontext()


def number_lines(scanned_df: DataFrame, only: Column | None = None) -> DataFrame:
    """Replace :func:`scan_lines` position columns with ``file_name`` and a 1-based ``line_no``.

    The line number is the position within the split plus the line counts of the file's earlier
    splits, so no single task has to process a whole file. If the ``only`` predicate is given,
    non-matching lines get a null line number and are not shuffled.
    """
    split_stats = scanned_df.groupBy("path", "split").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    logical_path = regexp_replace("path", "(/file_name=[^/]*)/.*", "$1")
    part = regexp_extract("path", r"/part=(-?\d+)/", 1).try_cast("long")
    running_total = F.sum("size").over(
        Window.partitionBy(logical_path).orderBy(part, "path", "split")
    )
    offsets = split_stats.select(
        "path", "split", (running_total - expr("size + first - 1")).alias("shift")
    )

    only = lit(True) if only is None else only
    with_offsets = scanned_df.filter(only).join(offsets, ["path", "split"], "left")
    lines = with_offsets.unionByName(scanned_df.filter(~only), allowMissingColumns=True)
    data_cols = scanned_df.drop("path", "split", "serial").columns
    return lines.select(
        _extract_file_name(col("path")), expr("serial + shift AS line_no"), *data_cols
    )


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Recursively read LF or CRLF text under ``path`` as ``(file_name, line_no, raw_line)``.

    Spark splits large files automatically. Set ``partitions`` only to spread a few non-splittable
    files, such as gzip archives, across that many tasks.
    """
    lines = number_lines(scan_lines(spark, path))
    return lines.repartition(partitions) if partitions else lines


def restore_files(
    lines: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write archived ``(file_name, line_no, raw_line)`` rows as text files in a new directory.

    Each file becomes a ``file_name=<name>`` directory of ordered parts with a bounded line count,
    so no single task has to process a whole file.
    """
    partition_cols = [*partition_by, "file_name", "part"]
    window = Window.partitionBy(*partition_cols).orderBy("line_no")
    line = col("raw_line")
    # Readers strip one BOM from the start of a file, so prepend another to preserve a BOM that is
    # part of the first line.
    has_leading_bom = (row_number().over(window) == 1) & line.startswith(
        BYTE_ORDER_MARK
    )
    escaped_line = when(has_leading_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    parts = lines.withColumn(
        "part", expr(f"line_no div {group_rows(lines.sparkSession)}")
    )
    parts.select(*partition_cols, escaped_line.alias("value")).write.partitionBy(
        *partition_cols
    ).text(path)


def write_ratings(
    ratings: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append headerless ``user,item,rating,ts`` CRLF lines without modifying existing files."""
    lines = ratings.select(*partition_by, format_rating_line().alias("value"))
    with (
        configured(ratings.sparkSession, _CONCURRENT_WRITERS_CONF)
        if partition_by
        else nullcontext()
    ):
        lines.write.mode("append").partitionBy(*partition_by).text(
            path, lineSep=LINE_END
        )


def read_written_ratings(
    spark: SparkSession, path: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Read :func:`write_ratings` output. ``partitions`` lists DDL columns, e.g. ``tier int``."""
    schema = ", ".join(
        ["user_id long", "item_id long", "rating double", "ts long", *partitions]
    )
    return spark.read.csv(path, schema=schema, mode="FAILFAST")


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``((user,item),(rating,prediction))`` lines to ``path``, which must not exist."""
    predictions.select(format_prediction_line()).write.text(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by :func:`write_predictions`."""
    return spark.read.text(path).select(*parse_prediction_fields("value"))
