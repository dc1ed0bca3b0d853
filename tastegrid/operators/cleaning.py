"""Validate, deduplicate and upsert ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, spark_partition_id, struct, when

from tastegrid.model import PAIR_KEY
from tastegrid.operators.skew import repartition_by_keys
from tastegrid.settings import task_count


def is_valid_rating() -> Column:
    """Return a non-null predicate that is true if no field is null and the rating is finite."""
    # Spark orders NaN above infinity, so the comparison also rejects NaN.
    return expr(
        """user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating IS NOT NULL
        AND abs(rating) < double('Infinity')"""
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null field or a non-finite rating. Duplicates and outliers are kept."""
    return ratings.filter(is_valid_rating())


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming events from a source with at-least-once delivery.

    Duplicates are assumed to be identical in all columns. The streaming key includes
    ``arrived_at`` so that a watermark on that column can evict state.
    """
    if not events.isStreaming:
        return events.dropDuplicates(["event_id"])
    # Streaming deduplication has no map-side combine, so a hot event would overload one task.
    # Deduplicate on a salted key first, at the cost of a second entry in the state store.
    salted = events.withColumn(
        "lane", spark_partition_id() % task_count(events.sparkSession)
    )
    partially_deduplicated = salted.dropDuplicates(
        ["event_id", "arrived_at", "lane"]
    ).drop("lane")
    return partially_deduplicated.dropDuplicates(["event_id", "arrived_at"])


def get_latest_ratings(
    ratings: DataFrame,
    order: Sequence[str] = ("ts", "rating"),
    partition_by: str | None = None,
) -> DataFrame:
    """Return the latest row for each (user, item) pair, ranked by the ``order`` columns.

    Rows are sorted within small partitions. The result is partitioned by the id column
    ``partition_by``, unless that column contains a hot key.
    """
    partitioned = repartition_by_keys(ratings, *PAIR_KEY, prefer=partition_by)
    latest = partitioned.groupBy(*PAIR_KEY).agg(F.max(struct(*order)).alias("winner"))
    value_cols = [name for name in ratings.columns if name in order]
    return latest.select(*PAIR_KEY, *(f"winner.{name}" for name in value_cols))


def upsert_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings into a table keyed by (user, item) and report each row's ``outcome``.

    The row with the latest ``ts`` is kept, with ties broken by the higher rating. The merge is
    idempotent and independent of arrival order.
    """
    value = struct("ts", "rating")
    old = repartition_by_keys(existing, *PAIR_KEY).select(*PAIR_KEY, value.alias("old"))
    new = get_latest_ratings(incoming).select(*PAIR_KEY, value.alias("new"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new") > col("old"), "updated")
        .otherwise("kept")
    )
    latest = greatest("old", "new")
    return old.join(new, PAIR_KEY, "full").select(
        *PAIR_KEY,
        latest["rating"].alias("rating"),
        latest["ts"].alias("ts"),
        outcome.alias("outcome"),
    )
