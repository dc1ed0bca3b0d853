"""Streaming monitoring of model error, trending items and scoring request outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from tastegrid.model import PAIR_KEY, RATING_COLUMNS, Model
from tastegrid.operators.cleaning import deduplicate_events, filter_valid_ratings
from tastegrid.operators.metrics import error, error_columns
from tastegrid.operators.scoring import predict_batch
from tastegrid.operators.skew import grid_join, top_k_per_group
from tastegrid.sources.storage import Store
from tastegrid.streaming.sinks import (
    MergedTable,
    Trigger,
    merge_stream_into,
    for_each_batch,
)


def monitor_error(
    feed: DataFrame, model: Model, output: str, trigger: Trigger = None
) -> list[StreamingQuery]:
    """Track model coverage and error per hour of ``ts``. Late events update their original hour."""
    table = _hourly_sums_table(feed.sparkSession, output)

    def update_hourly_sums(batch: DataFrame, _batch_id: int, store: Store) -> DataFrame:
        hour = expr("ts div 3600 - int(ts % 3600 < 0) AS hour")
        batch_sums = (
            predict_batch(model, batch, store)
            .groupBy(hour)
            .agg(
                *error_columns("n_ratings", "n_scored"),
                F.sum(error()).alias("error"),
                F.sum(error() * error()).alias("squared_error"),
            )
        )
        batch_sums = store(batch_sums)
        combined = batch_sums.unionByName(table.read(batch_sums.select("hour")))
        return combined.groupBy("hour").agg(
            *(F.sum(name).alias(name) for name in batch_sums.columns[1:])
        )

    events = deduplicate_events(filter_valid_ratings(feed)).select(*RATING_COLUMNS)
    return [merge_stream_into(table, events, update_hourly_sums, output, trigger)]


def read_hourly_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return the hourly coverage and error metrics tracked by :func:`monitor_error`."""
    hourly_sums = _hourly_sums_table(spark, output).read()
    return hourly_sums.selectExpr(
        "try_multiply(hour, 3600) AS hour_start",
        "n_ratings",
        "n_scored",
        "try_divide(error, n_scored) AS mean_error",
        "try_divide(squared_error, n_scored) AS mse",
    )


def _hourly_sums_table(spark: SparkSession, output: str) -> MergedTable:
    schema = (
        "hour long, n_ratings long, n_scored long, error double, squared_error double"
    )
    return MergedTable(spark, f"{output}/hours", ["hour"], schema)


def count_recent_ratings(
    feed: DataFrame,
    output: str,
    trigger: Trigger = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> list[StreamingQuery]:
    """Track each item's rating count and mean rating per sliding window of arrival time."""
    events = deduplicate_events(filter_valid_ratings(feed))
    grouped = events.groupBy(
        window("arrived_at", window_duration, slide_duration), "item_id"
    )
    counts = grouped.agg(*error_columns("n_ratings", "mean_rating")).select(
        unix_seconds("window.start").alias("window_start"),
        "item_id",
        "n_ratings",
        "mean_rating",
    )
    table = _window_counts_table(feed.sparkSession, output)
    return [for_each_batch(counts, table.merge, output, trigger)]


def read_trending_items(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated items per window from :func:`count_recent_ratings`."""
    counts = _window_counts_table(spark, output).read()
    top_items = top_k_per_group(
        counts, ["window_start"], [desc("n_ratings"), "item_id"], k
    )
    return top_items.select(
        "window_start", "place", "item_id", "n_ratings", "mean_rating"
    )


def _window_counts_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "window_start long, item_id long, n_ratings long, mean_rating double"
    return MergedTable(spark, f"{output}/counts", ["window_start", "item_id"], schema)


def match_requests(
    requests: DataFrame,
    feed: DataFrame,
    model: Model,
    output: str,
    trigger: Trigger = None,
    within_hours: int = 24,
) -> list[StreamingQuery]:
    """Score requests, join them to subsequent ratings of the same pair, and append the matches.

    A rating matches if it arrives between the request time and ``within_hours`` later, inclusive.

    Spark's built-in stream-stream join would put all rows of a user-item pair in one task. Instead,
    both streams are written to a state table bucketed by pair, and each micro-batch is joined to
    the stored rows for its pairs and time range, with hot keys salted.
    """
    spark = feed.sparkSession
    max_delay_micros = within_hours * 3600 * 10**6
    schema = "user_id long, item_id long, is_request boolean, id long, micros long, value double"
    state_table = MergedTable(spark, f"{output}/seen", (), schema, found_by=PAIR_KEY)
    matches_table = _matches_table(spark, output)

    def match_batch(batch: DataFrame, batch_id: int, store: Store) -> DataFrame:
        scored = predict_batch(model, batch.filter("is_request").drop("value"), store)
        scored = scored.withColumnRenamed("prediction", "value")
        new_df = store(batch.filter("NOT is_request").unionByName(scored))
        min_micros, max_micros = (
            new_df.agg(F.min("micros"), F.max("micros")).fillna(0).first()
        )
        state_df = state_table.read(new_df.select(*PAIR_KEY).distinct())
        state_df = store(
            state_df.filter(
                col("micros").between(
                    min_micros - max_delay_micros, max_micros + max_delay_micros
                )
            )
        )
        matches_table.merge(
            find_new_matches(new_df, state_df, max_delay_micros), batch_id
        )
        return new_df

    request_events = requests.dropna(subset=PAIR_KEY).selectExpr(
        *PAIR_KEY,
        "true AS is_request",
        "request_id AS id",
        "unix_micros(asked_at) AS micros",
    )
    rating_events = deduplicate_events(filter_valid_ratings(feed)).selectExpr(
        *PAIR_KEY, "false", "event_id", "unix_micros(arrived_at)", "rating"
    )
    events = request_events.withColumn("value", lit(None).cast("double")).union(
        rating_events
    )
    return [merge_stream_into(state_table, events, match_batch, output, trigger)]


def find_new_matches(
    new_df: DataFrame, state_df: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Join requests to ratings up to ``max_delay_micros`` later, where at least one row is new."""
    events = new_df.withColumn("is_new", lit(True)).unionByName(
        state_df.withColumn("is_new", lit(False))
    )
    events = events.withColumn("period", expr(f"micros div {max_delay_micros + 1}"))
    ratings = events.filter("NOT is_request").selectExpr(
        *PAIR_KEY,
        "period",
        "is_new",
        "id AS event_id",
        "micros AS rated_at",
        "value AS rating",
    )
    # Join each request to its own time bucket and the next. Only new requests join old ratings.
    requests = events.filter("is_request")
    requests = requests.withColumn("period", expr("explode(array(period, period + 1))"))
    requests = requests.withColumn(
        "is_new", expr("explode(array_distinct(array(true, NOT is_new)))")
    )
    joined = grid_join(requests, ratings, [*PAIR_KEY, "period", "is_new"])
    return joined.filter(
        f"rated_at - micros BETWEEN 0 AND {max_delay_micros}"
    ).selectExpr(
        "id AS request_id", "event_id", *PAIR_KEY, "rating", "value AS prediction"
    )


def read_matched_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches written by :func:`match_requests`."""
    return _matches_table(spark, output).read()


def _matches_table(spark: SparkSession, output: str) -> MergedTable:
    id_fields = "request_id long, event_id long, user_id long, item_id long"
    return MergedTable(
        spark, f"{output}/matches", (), f"{id_fields}, rating double, prediction double"
    )
