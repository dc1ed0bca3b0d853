"""Tests that streaming results match batch results despite out-of-order delivery and crashes."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from tastegrid.operators.metrics import error_summary
from tastegrid.operators.scoring import predict
from tastegrid.plans import backfills
from tastegrid.settings import BATCH_BYTES, GROUP_ROWS, configured
from tastegrid.sources.storage import create_local_table
from tastegrid.sources.tables import SCHEMAS, TableReader
from tastegrid.streaming import ingest, learning, monitoring
from tastegrid.streaming.replay import Replay, await_all
from tastegrid.streaming.sinks import MergedTable
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.data import START_TIME, to_arrow_table
from tests.support.session import list_scratch_tables


class FaultInjectingReplay:
    """Replays rows in random order, with duplicates across batches, and simulates a crash."""

    def __init__(self, spark, data, root: Path):
        self._spark = spark
        self._data = data
        self._root = root
        self._halves = {}
        self.output = str(root / "output")

    def stream(self, table_name: str):
        arrow_table = pq.read_table(f"{self._data.folder}/{table_name}.parquet")
        shuffled_indices = np.random.default_rng(5).permutation(len(arrow_table))
        self._halves[table_name] = [
            arrow_table.take(half) for half in np.array_split(shuffled_indices, 2)
        ]
        (self._root / table_name).mkdir()
        return self._spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self._root / table_name)
        )

    def run(self, start_queries, crash: bool = True) -> None:
        for batch_index in range(2):
            for table_name, halves in self._halves.items():
                pq.write_table(
                    halves[batch_index],
                    self._root / table_name / f"{batch_index}.parquet",
                )
            await_all(start_queries())
        if crash:
            delete_last_commit(self.output)
            await_all(start_queries())


def delete_last_commit(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch write."""
    commit_dirs = list(Path(output_dir).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for path in (
            commit_dir / str(last_batch_id),
            commit_dir / f".{last_batch_id}.crc",
        ):
            path.unlink()


@pytest.fixture
def delivery(spark, odd, tmp_path):
    return FaultInjectingReplay(spark, odd, tmp_path)


@pytest.fixture
def feed(delivery):
    return delivery.stream("rating_feed")


@pytest.fixture
def model(spark, odd):
    return TableReader(spark, odd.folder).model()


def test_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for name in ("first.csv", "second 2.csv"):
        # The last line is intentionally malformed.
        (landing_dir / name).write_bytes(b"1,2,3.0,4\r\n1,2,3.0,4\r\n1,2\r\n")
        await_all(ingest.ingest_files(spark, str(landing_dir), output_dir))
        delete_last_commit(output_dir)
        await_all(ingest.ingest_files(spark, str(landing_dir), output_dir))
    expected = [(name, 1, 2, 3.0, 4) for name in ("first.csv", "second 2.csv")] * 2
    assert_same_rows(ingest.read_ingested_ratings(spark, output_dir), expected)
    expected_quarantined = [
        (name, 3, "1,2", "too_few_fields") for name in ("first.csv", "second 2.csv")
    ]
    assert_same_rows(
        ingest.ingest_quarantine_table(spark, output_dir).read(), expected_quarantined
    )


def test_cleaned_events_match_batch(spark, odd, delivery, feed):
    delivery.run(lambda: ingest.clean_feed(feed, delivery.output))
    for table_name, operator in (("events", "<>"), ("quarantine", "=")):
        expected_sql = (
            f"FROM ({backfills.EVENT_STATUS_SQL}) WHERE status {operator} 'invalid'"
        )
        assert_same_rows(
            ingest.read_cleaned_events(spark, delivery.output, table_name),
            odd.query(expected_sql),
        )


def test_upserts_match_batch(spark, odd, delivery, feed):
    delivery.run(lambda: ingest.upsert_feed(feed, delivery.output))
    current_df = ingest.current_ratings_table(spark, delivery.output).read()
    assert_same_rows(current_df, odd.query(backfills.WINNING_EVENTS_SQL))


def test_hourly_errors_match_batch(spark, odd, delivery, feed, model):
    delivery.run(lambda: monitoring.monitor_error(feed, model, delivery.output))
    hourly_errors_df = monitoring.read_hourly_errors(spark, delivery.output)
    assert_same_rows(hourly_errors_df, odd.query(backfills.HOURLY_ERROR_SQL))


def test_trending_items_match_batch(spark, odd, delivery, feed):
    delivery.run(lambda: monitoring.count_recent_ratings(feed, delivery.output))
    trending_df = monitoring.read_trending_items(spark, delivery.output)
    assert_same_rows(trending_df, odd.query(backfills.TRENDING_ITEMS_SQL))


def test_matched_requests_match_batch(spark, odd, delivery, feed, model):
    requests_df = delivery.stream("score_requests")
    delivery.run(
        lambda: monitoring.match_requests(requests_df, feed, model, delivery.output)
    )
    matches_df = monitoring.read_matched_requests(spark, delivery.output)
    assert_same_rows(matches_df, odd.query(backfills.MATCHED_REQUESTS_SQL))


def test_user_vectors_match_batch(spark, odd, delivery, feed, model, any_size):
    delivery.run(
        lambda: learning.stream_user_vectors(feed, model.item_factors, delivery.output)
    )
    vectors_df = learning.user_vectors_table(spark, delivery.output).read()
    assert_same_rows(vectors_df, brute.stream_user_factors(odd))


def test_online_training_is_idempotent_on_batch_replay(odd, delivery, feed, model):
    delivery.run(
        lambda: learning.OnlineModel(model, delivery.output).start(feed), crash=False
    )
    online_model = learning.OnlineModel(model, delivery.output)
    rows_before = online_model.current().as_table().collect()
    delete_last_commit(delivery.output)
    await_all(online_model.start(feed))
    assert_same_rows(online_model.current().as_table(), rows_before, 0)
    assert sum(row.n_events for row in rows_before) == 2 * len(odd.events)


def test_long_stream_uses_bounded_batches_and_cleans_up_scratch_tables(
    spark, odd, model, tmp_path
):
    online_model = learning.OnlineModel(model, str(tmp_path))
    replay = Replay(spark)
    events_df = TableReader(spark, odd.folder).raw("rating_feed").repartition(4)
    with configured(spark, {BATCH_BYTES: 1}):
        feed = replay.table(events_df, "arrived_at")
    scratch_before = list_scratch_tables(spark)
    replay.run(lambda: online_model.start(feed))
    assert len(list(tmp_path.glob("learned/manifests/*.json"))) >= 10
    assert list_scratch_tables(spark) == scratch_before
    assert sum(
        row.n_events for row in online_model.current().as_table().collect()
    ) == 2 * len(odd.events)


def test_micro_batch_writes_user_state_once_and_leaves_no_changelog(
    spark, odd, delivery, feed, model, monkeypatch
):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        original_write(writer, path, **options)
        if (
            "gram" in (df := spark.read.parquet(path)).columns
            and "item_id" not in df.columns
        ):
            written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    online_model = learning.OnlineModel(model, delivery.output)
    delivery.run(lambda: online_model.start(feed), crash=False)
    assert len(written_paths) == 2 and all(
        "/learned/" in path for path in written_paths
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert not list(Path(delivery.output).rglob("*.changelog"))
    assert sum(
        row.n_events for row in online_model.current().as_table().collect()
    ) == 2 * len(odd.events)


def test_merge_partitions_unique_keys_without_sampling_pass(spark, tmp_path):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    keys_df = spark.range(1000)
    rows_read = spark.sparkContext.accumulator(0)
    merged_table = MergedTable(spark, str(tmp_path), ["id"], "id long", ["id"])
    with configured(spark, {GROUP_ROWS: 1600}):
        merged_table.merge(keys_df.mapInArrow(count_rows, keys_df.schema), 0)
    assert rows_read.value == 1000 * len(["count", "write"])
    assert_same_rows(merged_table.read(), keys_df)


def test_key_lookup_prunes_files(spark, tmp_path):
    merged_table = MergedTable(
        spark, str(tmp_path), ["key"], "key long, value long", ["key"]
    )
    with configured(spark, {GROUP_ROWS: 1600}):
        merged_table.merge(spark.range(3000).selectExpr("id AS key", "0 AS value"), 0)
        merged_table.merge(spark.range(700).selectExpr("id AS key", "1 AS value"), 1)
    result_df = merged_table.read(
        create_local_table(spark, [(5,), (2000,), (-1,)], "key int")
    )
    assert_same_rows(result_df, [(5, 1), (2000, 0)])
    assert len(result_df.inputFiles()) <= 0.25 * len(merged_table.read().inputFiles())
    assert merged_table.read(create_local_table(spark, [], "key long")).isEmpty()


def test_small_batch_reads_few_model_files(spark, model, tmp_path, monkeypatch):
    user_factors = spark.range(3000).selectExpr(
        "id AS user_id", "array_repeat(1D, 10) AS features"
    )
    online_model = learning.OnlineModel(
        replace(model, user_factors=user_factors), str(tmp_path / "output")
    )
    original_state_before = online_model._state_before
    files_read = []

    def state_before_spy(keys_df):
        files_read.extend(
            path
            for path in original_state_before(keys_df).inputFiles()
            if "/stored/" in path
        )
        return original_state_before(keys_df)

    monkeypatch.setattr(online_model, "_state_before", state_before_spy)
    (tmp_path / "landing").mkdir()
    event = to_arrow_table("rating_feed", [(1, 1, 1, 3.0, 0, START_TIME)])
    pq.write_table(event, tmp_path / "landing" / "event.parquet")
    feed = spark.readStream.schema(SCHEMAS["rating_feed"]).parquet(
        str(tmp_path / "landing")
    )
    with configured(spark, {GROUP_ROWS: 1600}):
        await_all(online_model.start(feed))
    assert (
        0
        < len(files_read)
        <= 0.15 * len(list(tmp_path.glob("output/stored/**/part*.parquet")))
    )


def test_hot_event_is_deduplicated_in_two_stages_on_jvm(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for file_index in range(8):
        duplicates = to_arrow_table(
            "rating_feed", [(1, 1, 1, 3.0, 0, START_TIME)] * 100
        )
        pq.write_table(duplicates, landing_dir / f"{file_index}.parquet")
    feed = spark.readStream.schema(SCHEMAS["rating_feed"]).parquet(str(landing_dir))
    with configured(spark, {"spark.sql.files.minPartitionNum": 8}):
        await_all(queries := ingest.clean_feed(feed, output_dir))
    assert ingest.read_cleaned_events(spark, output_dir).count() == 1
    assert [state.numRowsTotal for state in queries[0].lastProgress.stateOperators] == [
        1,
        8,
    ]


def test_online_training_reduces_error_on_holdout_week(spark, data_root, tmp_path):
    reader = TableReader(spark, str(data_root / "sf0.1"))
    replay = Replay(spark)
    events_df = reader.raw("rating_feed").withColumn(
        "second", unix_seconds("arrived_at")
    )
    is_train = col("second") < events_df.agg(F.max("second")).first()[0] - 7 * 86400
    online_model = learning.OnlineModel(reader.model(), str(tmp_path))
    train_stream = replay.table(events_df.filter(is_train), "arrived_at")
    replay.run(lambda: online_model.start(train_stream))

    holdout_df = events_df.filter(~is_train).dropna().filter("rating BETWEEN 0.5 AND 5")
    baseline_df = predict(reader.model(), holdout_df, "drop")
    baseline_metrics = error_summary(baseline_df).first()
    online_metrics = error_summary(
        predict(online_model.current(), baseline_df.drop("prediction"))
    ).first()
    assert online_metrics.mse < 0.95 * baseline_metrics.mse
    assert (
        predict(online_model.current(), holdout_df, "drop").count()
        > baseline_metrics.n_scored
    )


def test_watermark_evicts_expired_state(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    feed = spark.readStream.schema(SCHEMAS["rating_feed"]).parquet(str(landing_dir))
    events = [
        (day, 1, 1, 3.0, 0, START_TIME + timedelta(days=day)) for day in range(10)
    ]
    for name, rows in (("early", events[:5]), ("all", events)):
        pq.write_table(
            to_arrow_table("rating_feed", rows), landing_dir / f"{name}.parquet"
        )
        queries = ingest.clean_feed(
            feed.withWatermark("arrived_at", "36 hours"), output_dir
        )
        await_all(queries)
    assert ingest.read_cleaned_events(spark, output_dir).count() == 10
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_merged_table_keeps_latest_rows_and_compacts_versions(spark, tmp_path):
    schema, expected = "key int, value int", {}
    merged_table = MergedTable(spark, str(tmp_path), ["key"], schema, fan_in=2)
    assert merged_table.read().isEmpty()
    for batch_id in range(9):
        changes = {batch_id % 4: batch_id, 100 + batch_id: batch_id}
        merged_table.merge(
            create_local_table(spark, list(changes.items()), schema), batch_id
        )
        expected |= changes
        assert dict(merged_table.read().collect()) == expected
    merged_table.merge(create_local_table(spark, [(0, -1)], schema), 8)
    assert dict(merged_table.read().collect()) == expected
    assert len({Path(path).parent for path in merged_table.read().inputFiles()}) == 2
