"""Backfills that replay stored tables through the streaming jobs.

Each job receives its input in three batches, is stopped after each batch and restarted from its
checkpoint, and returns its final table. The checkpoint and the table are stored in ``output``,
which must be a new folder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.plans.common import (
    CLEANED_TABLES_SQL,
    DOT_SQL,
    PARSED_LINES_SQL,
    resolve_output_folder,
)
from tastegrid.sources.tables import TableReader
from tastegrid.streaming import ingest, learning, monitoring
from tastegrid.streaming.replay import Replay


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame], Sequence[StreamingQuery]],
) -> None:
    replay = Replay(spark)
    feed = replay.table(TableReader(spark, data_dir).raw("rating_feed"), "arrived_at")
    replay.run(lambda: start(feed))


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived text files from a landing folder with exactly-once semantics."""
    replay, output = Replay(spark), resolve_output_folder(spark, output)
    landing_dir = replay.files(TableReader(spark, data_dir).raw("rating_lines"))
    replay.run(lambda: ingest.ingest_files(spark, landing_dir, output))
    return ingest.read_ingested_ratings(spark, output)


INGESTED_RATINGS_SQL = f"{PARSED_LINES_SQL} SELECT * EXCLUDE (line_no) FROM parsed"


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events, label them on time or late, quarantine invalid ones, and return all."""
    output = resolve_output_folder(spark, output)
    _replay_feed(spark, data_dir, lambda feed: ingest.clean_feed(feed, output))
    quarantined = ingest.read_cleaned_events(spark, output, "quarantine")
    return ingest.read_cleaned_events(spark, output).union(quarantined)


EVENT_STATUS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT DISTINCT event_id, user_id, item_id, rating, ts,
    CASE WHEN event_id NOT IN (SELECT event_id FROM events) THEN 'invalid'
        WHEN ts < floor(epoch(arrived_at)) - 3600 THEN 'late' ELSE 'on_time' END AS status
FROM rating_feed
"""


def stream_upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a table of the latest rating for each user and item."""
    output = resolve_output_folder(spark, output)
    _replay_feed(spark, data_dir, lambda feed: ingest.upsert_feed(feed, output))
    return ingest.current_ratings_table(spark, output).read()


WINNING_EVENTS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT user_id, item_id, rating, ts, event_id FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC, event_id DESC) = 1
"""


def stream_error_by_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the stored model's hourly coverage and error on the feed."""
    model, output = TableReader(spark, data_dir).model(), resolve_output_folder(
        spark, output
    )
    _replay_feed(
        spark, data_dir, lambda feed: monitoring.monitor_error(feed, model, output)
    )
    return monitoring.read_hourly_errors(spark, output)


HOURLY_ERROR_SQL = f"""{CLEANED_TABLES_SQL},
errors AS (
    SELECT ts - (ts % 3600 + 3600) % 3600 AS hour_start, rating - {DOT_SQL} AS error
    FROM events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
SELECT hour_start, count(*) AS n_ratings, count(error) AS n_scored, avg(error) AS mean_error,
    avg(error * error) AS mse
FROM errors GROUP BY hour_start
"""


def stream_trending_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most rated items per 24-hour window, sliding every six hours.

    Items missing from the model are included.
    """
    output = resolve_output_folder(spark, output)
    _replay_feed(
        spark, data_dir, lambda feed: monitoring.count_recent_ratings(feed, output)
    )
    return monitoring.read_trending_items(spark, output)


TRENDING_ITEMS_SQL = f"""{CLEANED_TABLES_SQL},
windows AS (
    SELECT (floor(epoch(arrived_at) / 21600)::BIGINT - unnest(range(4))) * 21600 AS window_start,
        item_id, rating
    FROM events
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id))::INT AS place,
    item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM windows GROUP BY window_start, item_id QUALIFY place <= 10
"""


def stream_join_actual_predicted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming requests and join each to matching ratings that arrive within 24 hours."""
    tables, replay, output = (
        TableReader(spark, data_dir),
        Replay(spark),
        resolve_output_folder(spark, output),
    )
    requests = replay.table(tables.raw("score_requests"), "asked_at")
    feed = replay.table(tables.raw("rating_feed"), "arrived_at")
    replay.run(
        lambda: monitoring.match_requests(requests, feed, tables.model(), output)
    )
    return monitoring.read_matched_requests(spark, output)


MATCHED_REQUESTS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT request_id, event_id, user_id, item_id, rating, {DOT_SQL} AS prediction
FROM score_requests JOIN events USING (user_id, item_id)
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
WHERE epoch_us(arrived_at) - epoch_us(asked_at) BETWEEN 0 AND 24 * 3600 * 1e6
"""


def stream_user_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each user's factors from their events so far, with the stored item factors fixed."""
    item_factors, output = TableReader(
        spark, data_dir
    ).model().item_factors, resolve_output_folder(spark, output)
    _replay_feed(
        spark,
        data_dir,
        lambda feed: learning.stream_user_vectors(feed, item_factors, output),
    )
    return learning.user_vectors_table(spark, output).read()


def stream_online_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the stored user and item factors online from the feed, counting events per vector."""
    online_model = learning.OnlineModel(
        TableReader(spark, data_dir).model(), resolve_output_folder(spark, output)
    )
    _replay_feed(spark, data_dir, online_model.start)
    return online_model.current().as_table()
