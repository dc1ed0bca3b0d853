"""Streaming ingestion of ratings from text files and event feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tastegrid.model import PAIR_KEY, RATING_COLUMNS
from tastegrid.operators.cleaning import (
    deduplicate_events,
    is_valid_rating,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastegrid.operators.parsing import (
    find_malformed_lines,
    classify_lines,
    parse_ratings,
)
from tastegrid.settings import batch_bytes
from tastegrid.sources import text
from tastegrid.sources.storage import scratch_space
from tastegrid.streaming.sinks import (
    MergedTable,
    Trigger,
    append_stream,
    for_each_batch,
)

_RATING_SCHEMA = "user_id long, item_id long, rating double, ts long"


def ingest_files(
    spark: SparkSession, landing_dir: str, output: str, trigger: Trigger = None
) -> list[StreamingQuery]:
    """Append the lines of new text files to ``<output>/ratings`` or ``<output>/quarantine``.

    Malformed lines are quarantined with their line numbers. Files must be placed in ``landing_dir``
    atomically, for example by a rename.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes(spark))
    text_df = reader.text(landing_dir, recursiveFileLookup=True)
    quarantine = ingest_quarantine_table(spark, output)

    def quarantine_malformed_lines(batch: DataFrame, batch_id: int) -> None:
        with scratch_space() as store:
            is_malformed = col("kind") == "bad"
            classified = store(
                classify_lines(text.with_serial_ids(batch)).drop(*RATING_COLUMNS)
            )
            quarantine.merge(
                find_malformed_lines(
                    text.number_lines(classified, is_malformed).filter(is_malformed)
                ),
                batch_id,
            )

    return [
        append_stream(
            parse_ratings(text.with_file_name(text_df), strict=False),
            output,
            "ratings",
            trigger,
        ),
        for_each_batch(
            text.with_file_split(text_df), quarantine_malformed_lines, output, trigger
        ),
    ]


def ingest_quarantine_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the quarantine table written by :func:`ingest_files`."""
    schema = "file_name string, line_no long, raw_line string, reason string"
    return MergedTable(spark, f"{output}/quarantine", (), schema)


def read_ingested_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the ratings written by :func:`ingest_files`, with their source ``file_name``."""
    return spark.read.schema(f"file_name string, {_RATING_SCHEMA}").parquet(
        f"{output}/ratings"
    )


def clean_feed(
    feed: DataFrame, output: str, trigger: Trigger = None, late_seconds: int = 3600
) -> list[StreamingQuery]:
    """Append deduplicated events to ``<output>/events``, or to ``<output>/quarantine`` if invalid.

    The ``status`` column is "invalid", "late" (arrived more than ``late_seconds`` after ``ts``)
    or "on_time".
    """
    is_late = col("ts") < unix_seconds("arrived_at") - late_seconds
    status = (
        when(~is_valid_rating(), "invalid").when(is_late, "late").otherwise("on_time")
    )

    def write_events(events: DataFrame, table_name: str) -> StreamingQuery:
        deduplicated = deduplicate_events(events).select(
            "event_id", *RATING_COLUMNS, status.alias("status")
        )
        return append_stream(deduplicated, output, table_name, trigger)

    invalid_events = feed.filter(~is_valid_rating())
    return [
        write_events(filter_valid_ratings(feed), "events"),
        write_events(invalid_events, "quarantine"),
    ]


def read_cleaned_events(
    spark: SparkSession, output: str, table_name: str = "events"
) -> DataFrame:
    """Read the "events" or "quarantine" table written by :func:`clean_feed`."""
    return spark.read.schema(f"event_id long, {_RATING_SCHEMA}, status string").parquet(
        f"{output}/{table_name}"
    )


def upsert_feed(
    feed: DataFrame, output: str, trigger: Trigger = None
) -> list[StreamingQuery]:
    """Upsert the latest event per user-item pair, by greatest ``ts``, rating, then ``event_id``.

    Duplicates cannot change a maximum, so no deduplication state is needed.
    """
    events = filter_valid_ratings(feed).select(*RATING_COLUMNS, "event_id")
    latest_ratings = get_latest_ratings(events, ("ts", "rating", "event_id"))
    table = current_ratings_table(feed.sparkSession, output)
    return [for_each_batch(latest_ratings, table.merge, output, trigger)]


def current_ratings_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by :func:`upsert_feed`."""
    return MergedTable(
        spark, f"{output}/ratings", PAIR_KEY, f"{_RATING_SCHEMA}, event_id long"
    )
