"""Tests that jobs minimize shuffle count and row width while staying correct on edge cases."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from tastegrid.operators import cleaning, corating, recommend, skew
from tastegrid.plans import serving
from tastegrid.settings import BROADCAST_BYTES, GROUP_ROWS, configured
from tastegrid.sources.tables import SCHEMAS, TableReader
from tastegrid.streaming import learning
from tastegrid.streaming.replay import await_all
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.data import (
    INVALID_VECTORS,
    INF,
    MAX_LONG,
    NAN,
    START_TIME,
    to_arrow_table,
    write_tables,
)
from tests.support.session import largest_partition_share, get_physical_plan, table

# Synthetic edge cases: nulls, non-finite values, duplicates, re-rated pairs, an item rated only 0,
# extreme IDs, and a user with a single rating.
EDGE_CASE_RATINGS = [
    *[(None, 1, 3.0, 1), (1, None, 3.0, 1), (1, 1, None, 9), (1, 1, 3.0, None)],
    *[(2, 2, NAN, 9), (2, 3, INF, 9)],
    *[(3, 4, 2.5, 7), (3, 4, 2.5, 7), (3, 4, 4.1, 7), (3, 4, 5.0, -7)],
    *[(user, 30, 0.0, 1) for user in range(5)],
    *[
        (user, item, -1.5, 1)
        for user in (-MAX_LONG, 1, MAX_LONG)
        for item in (-MAX_LONG, 1, MAX_LONG)
    ],
    (1000, 5, 4.0, 1),
]


def random_ratings(count: int, num_users: int) -> list[tuple]:
    """Generate random ratings for 24 items."""
    samples = np.random.default_rng(4).integers(
        [0, 0, 1, 0], [num_users, 24, 11, 3], size=(count, 4)
    )
    return [
        (user, item, half_stars / 2, ts)
        for user, item, half_stars, ts in samples.tolist()
    ]


def make_item_vectors() -> list[tuple]:
    """Generate valid vectors for most rated items and invalid vectors for others."""
    vectors = np.random.default_rng(5).normal(size=(20, 10)).tolist()
    return list(enumerate(vectors + INVALID_VECTORS))


def write_tables_with_requests(folder, ratings: list[tuple]):
    """Write test tables with score requests for rated pairs (some repeated) and edge-case pairs."""
    pairs = [row[:2] for row in ratings[::3] + EDGE_CASE_RATINGS] + [
        (5000, 1),
        (1, 5000),
        (None, None),
    ]
    requests = [
        (request_id, *pair, START_TIME) for request_id, pair in enumerate(pairs)
    ]
    return write_tables(
        folder,
        ratings=ratings + EDGE_CASE_RATINGS,
        score_requests=requests,
        item_factors=make_item_vectors(),
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each checkpointed DataFrame, with auto-broadcast disabled."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        captured_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield captured_plans


def user_shuffle_partition_counts(*plans: str) -> list[int]:
    """Return the partition count of each shuffle whose first key is user_id."""
    matches = re.findall(
        r"Exchange hashpartitioning\(user_id.*?, (\d+)\)", "".join(plans)
    )
    return [int(num_partitions) for num_partitions in matches]


def test_item_similarity_shuffles_ratings_by_user_once(spark, plans):
    similar_df = corating.similar_items_by_ratings(
        table(spark, "ratings", random_ratings(600, 100))
    )
    assert (
        len(user_shuffle_partition_counts(*plans, get_physical_plan(similar_df))) == 1
    )


def test_latest_ratings_balances_partitions_for_hot_user(spark, large):
    columns = "if(id % 2 = 0, 7, id) user_id", "id % 499 item_id", "1D rating", "id ts"
    ratings_df = spark.range(4000).selectExpr(*columns)
    latest_df = cleaning.get_latest_ratings(ratings_df, partition_by="user_id")
    assert_same_rows(latest_df, cleaning.get_latest_ratings(ratings_df))
    assert largest_partition_share(latest_df.filter("user_id = 7")) < 0.25


@pytest.mark.parametrize("hot_rows", [0, 600])
def test_segments_are_shuffled_to_tiles_in_batches(
    spark, tmp_path, monkeypatch, hot_rows
):
    rows = random_ratings(3000, 1000) + random_ratings(hot_rows, 1) + EDGE_CASE_RATINGS
    data = write_tables(tmp_path, ratings=rows)
    original_candidates = corating._candidates
    batch_stats = []

    def candidates_spy(batches_df, tiling):
        batch_stats.append(
            batches_df.agg(F.count("*"), F.sum(size("row_sizes"))).first()
        )
        return original_candidates(batches_df, tiling)

    monkeypatch.setattr(corating, "_candidates", candidates_spy)
    monkeypatch.setattr(corating, "_SEGMENT_BYTES", 2000)
    with configured(spark, {GROUP_ROWS: 20}):
        similar_df = serving.similar_items_by_ratings(spark, data.folder)
    assert_same_rows(similar_df, data.query(serving.CORATED_ITEMS_SQL))
    ((n_rows, n_segments),) = batch_stats
    assert n_rows < n_segments / 2


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 3000], ids=["few users", "many users"]
)
def test_explanations_shuffle_each_table_by_user_once(
    spark, tmp_path, plans, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "_TASK_ROWS", 30)
    data = write_tables_with_requests(tmp_path, random_ratings(1200, 150))
    with configured(spark, {BROADCAST_BYTES: broadcast_bytes, GROUP_ROWS: 100}):
        explanations_df = serving.explain_predictions(spark, data.folder)
    assert_same_rows(explanations_df, brute.explain_predictions(data))
    request_partitions, rating_partitions = user_shuffle_partition_counts(*plans)
    assert request_partitions == rating_partitions >= 40


def test_hot_user_ratings_are_stored_across_partitions_without_vectors(
    spark, tmp_path, monkeypatch
):
    data = write_tables_with_requests(
        tmp_path, random_ratings(300, 40) + random_ratings(600, 1)
    )
    original_grid_join = recommend.grid_join
    captured_dfs = []

    def grid_join_spy(solved_df, ratings_df, *args):
        captured_dfs.extend(
            [ratings_df, original_grid_join(solved_df, ratings_df, *args)]
        )
        return captured_dfs[-1]

    monkeypatch.setattr(recommend, "grid_join", grid_join_spy)
    with configured(spark, {GROUP_ROWS: 20}):
        explanations_df = serving.explain_predictions(spark, data.folder)
    assert_same_rows(explanations_df, brute.explain_predictions(data))
    ratings_df, joined_df = captured_dfs
    assert joined_df.rdd.getNumPartitions() == ratings_df.rdd.getNumPartitions()
    assert (
        "features" not in ratings_df.columns
        and largest_partition_share(ratings_df.filter("user_id = 0")) < 0.5
    )


def deliver_and_run_stream(spark, data, folder, events: list[tuple]):
    """Write one event file, run the user vector stream to completion, and return its query."""
    (landing_dir := folder / "landing").mkdir(exist_ok=True)
    file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table("rating_feed", events), landing_dir / file_name)
    feed = spark.readStream.schema(SCHEMAS["rating_feed"]).parquet(str(landing_dir))
    item_factors = TableReader(spark, data.folder).model().item_factors
    await_all(
        queries := learning.stream_user_vectors(
            feed, item_factors, str(folder / "output")
        )
    )
    return queries[0]


def test_micro_batch_shuffles_one_aggregate_per_user(spark, tmp_path):
    events = [(n, n % 300, n % 19, 3.0, 0, START_TIME) for n in range(6000)]
    data = write_tables(tmp_path, item_factors=make_item_vectors())
    query = deliver_and_run_stream(spark, data, tmp_path, events)
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 300


def test_stream_with_edge_case_events_resumes_from_unclustered_run(
    spark, tmp_path, monkeypatch
):
    ratings = random_ratings(600, 200) + random_ratings(300, 1) + EDGE_CASE_RATINGS
    events = [
        (event_id, *rating, START_TIME) for event_id, rating in enumerate(ratings)
    ]
    data = write_tables(tmp_path, rating_feed=events, item_factors=make_item_vectors())
    with monkeypatch.context() as patch:
        patch.setattr(learning, "clustered_stream", lambda df, key: df)
        deliver_and_run_stream(spark, data, tmp_path, events[::3])
    for batch in (events * 2, events[:5]):
        deliver_and_run_stream(spark, data, tmp_path, batch)
    vectors_df = learning.user_vectors_table(spark, str(tmp_path / "output")).read()
    assert_same_rows(vectors_df, brute.stream_user_factors(data))


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_clustered_stream_spreads_hot_key_and_colocates_other_keys(spark, hot):
    df = spark.range(0, 8000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 500) AS key", "id"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        clustered_df = skew.clustered_stream(df, "key")
        assert_same_rows(clustered_df, df)
        assert largest_partition_share(clustered_df) < 0.25
        key_partitions_df = clustered_df.select("key", spark_partition_id()).distinct()
        assert key_partitions_df.filter("key >= 0").count() == 500
