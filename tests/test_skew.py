"""Tests that hot keys are split without changing results and long graph chains converge."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    collect_list,
    count,
    row_number,
    sort_array,
    spark_partition_id,
)

from tastegrid.operators import corating, search
from tastegrid.operators.graph import connected_components, filter_k_core
from tastegrid.operators.scoring import predict_batch
from tastegrid.operators.skew import (
    HotKeys,
    fits_broadcast,
    lookup,
    number_rows,
    repeat_rows,
)
from tastegrid.plans.serving import CORATED_ITEMS_SQL, explain_predictions
from tastegrid.settings import BROADCAST_BYTES, GROUP_ROWS, PARTITIONS, configured
from tastegrid.sources.storage import cut_lineage, create_local_table
from tastegrid.sources.tables import TableReader
from tastegrid.streaming.monitoring import find_new_matches
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.data import START_TIME, write_tables
from tests.support.session import largest_partition_share, get_physical_plan, table


@pytest.fixture
def skewed(spark, large):
    """Yield 6,000 rows, of which a third are duplicates of one row and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END AS key"
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        yield spark.range(0, 6000, 1, 30).selectExpr(
            key_expr, "if(id % 3 = 0, 0, id) AS value"
        )


def test_broadcast_threshold_is_inclusive(spark):
    with configured(spark, {BROADCAST_BYTES: 1000}):
        assert fits_broadcast(spark.range(10), row_bytes=100)
        assert not fits_broadcast(spark.range(11), row_bytes=100)


def test_broadcast_size_check_avoids_full_scan(spark):
    fails_on_full_scan_df = spark.range(0, 100_000, 1, 100).where(
        "assert_true(id < 99000) IS NULL"
    )
    with configured(spark, {BROADCAST_BYTES: 1000}):
        assert not fits_broadcast(fails_on_full_scan_df)


def test_only_hot_keys_are_salted(skewed):
    assert HotKeys.find(skewed, "key").table.count() == 2
    assert HotKeys.find(skewed.where("key != 7"), "key").columns == ["key"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(600).selectExpr("id AS key", "-id AS name")
    joined_df = lookup(skewed, lookup_df, "key", how)
    assert re.search(r"SortMergeJoin \[key#\w+, key_salt", get_physical_plan(joined_df))
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < largest_partition_share(skewed.join(lookup_df, "key", how))
    )


def test_hot_key_in_single_input_partition_is_split(spark, skewed):
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "id AS value"
    )
    lookup_df = spark.range(600).selectExpr("int(id) AS key", "-id AS name")
    joined_df = lookup(df, lookup_df, "key")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined_df) < 0.25


def test_higher_partition_count_salts_more_keys(spark, large):
    df = spark.range(1500 * 60).selectExpr("id % 1500 AS key")
    with configured(spark, {PARTITIONS: 400}):
        assert HotKeys.find(df, "key").table.count() == 1500


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_matches_window_functions(skewed, keys):
    df = skewed.dropna().select(*keys, "value")
    window = Window.partitionBy(*keys)
    row_index = row_number().over(window.orderBy("value")) - 1
    numbered_df = number_rows(df, keys, ["value"])
    assert_same_rows(numbered_df, df.select("*", row_index, count("*").over(window)))


def test_repeat_rows_balances_partitions(spark, large):
    counts_df = create_local_table(
        spark, [(1, 0), (2, 1), (3, 48), (4, 49), (5, 9000)], "key int, n long"
    )
    repeated_df = repeat_rows(counts_df, "n")
    assert_same_rows(repeated_df.groupBy("key").count(), counts_df.where("n > 0"))
    assert largest_partition_share(repeated_df) < 0.25


@pytest.mark.parametrize("shuffled", [False, True])
def test_each_long_chain_forms_one_connected_component(spark, shuffled):
    nodes = np.random.default_rng(0).permutation(4000) if shuffled else np.arange(4000)
    chains = nodes.reshape(2, -1).tolist()
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    with configured(
        spark, {GROUP_ROWS: 10, "spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    ):
        edges_df = create_local_table(spark, edges, "a long, b long").repartition(
            8, "a"
        )
        labels_df = connected_components(edges_df)
    components_df = (
        labels_df.groupBy("label").agg(sort_array(collect_list("node"))).drop("label")
    )
    assert_same_rows(components_df, [(sorted(chain),) for chain in chains])


def test_k_core_converges_on_cascading_removals(spark, any_size):
    core = [(user, item) for user in range(2) for item in range(2)]
    tail = [(n + 1, item) for n in range(1, 7) for item in (n, n + 1)]
    rows = [(user, item, 3.0, 0) for user, item in core + tail] * 2
    expected = brute.k_core(
        pd.DataFrame(rows, columns=["user_id", "item_id", "r", "t"]), 2
    )
    assert len(expected) == 2 * len(core)
    assert_same_rows(filter_k_core(table(spark, "ratings", rows), 2, 2), expected)


@pytest.mark.parametrize("tasks", [8, 40])
def test_item_similarity_uses_full_parallelism_without_materializing_all_pairs(
    spark, tmp_path, monkeypatch, tasks
):
    samples = (
        np.random.default_rng(2)
        .integers([0, 0, -2], [300, 24, 6], size=(3000, 3))
        .tolist()
    )
    data = write_tables(
        tmp_path, ratings=[(u, i, float(stars), 0) for u, i, stars in samples]
    )
    original_candidates = corating._candidates
    stats = []

    def candidates_spy(batches_df, tiling):
        n_nonempty_partitions = (
            batches_df.select(spark_partition_id()).distinct().count()
        )
        stats.extend(
            [
                n_nonempty_partitions,
                tiling.bands,
                tiling.shards,
                original_candidates(batches_df, tiling).count(),
            ]
        )
        return original_candidates(batches_df, tiling)

    monkeypatch.setattr(corating, "_candidates", candidates_spy)
    with configured(spark, {GROUP_ROWS: 9, PARTITIONS: tasks}):
        similar_df = corating.similar_items_by_ratings(
            TableReader(spark, data.folder).ratings(), k=2
        )
    assert_same_rows(
        similar_df, data.query(f"FROM ({CORATED_ITEMS_SQL}) WHERE place <= 2")
    )
    n_nonempty_partitions, n_bands, n_shards, n_rows = stats
    assert n_nonempty_partitions >= tasks and n_bands == 2 and n_shards > 1
    assert n_rows == 24 * n_bands * 2


def test_batch_scoring_balances_partitions_for_hot_user(spark, odd, skewed):
    batch_df = skewed.selectExpr("key AS user_id", "value % 997 AS item_id")
    scored_df = predict_batch(
        TableReader(spark, odd.folder).model(), batch_df, cut_lineage
    )
    assert re.search(
        r"SortMergeJoin \[user_id#\w+, user_id_salt", get_physical_plan(scored_df)
    )
    assert scored_df.count() == 6000 and largest_partition_share(scored_df) < 0.25


@pytest.mark.parametrize("is_request", ["id % 1000 = 0", "id % 1000 > 0", "id % 4 = 0"])
def test_request_matching_balances_partitions_for_hot_pair(spark, skewed, is_request):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id",
        "7L AS item_id",
        f"{is_request} AS is_request",
        "id",
        "id AS micros",
        "1D AS value",
    )
    matches_df = find_new_matches(df.where("id % 3 > 0"), df.where("id % 3 = 0"), 900)
    request_ids = {row.id for row in df.where("is_request AND user_id = 0").collect()}
    pairs_in_window = (
        (a, b)
        for a in request_ids
        for b in range(a, min(a + 901, 2000), 2)
        if b not in request_ids
    )
    expected = [(a, b) for a, b in pairs_in_window if a % 3 or b % 3]
    assert sorted(matches_df.select("request_id", "event_id").collect()) == sorted(
        expected
    )
    assert largest_partition_share(matches_df) < 0.3


def test_hot_user_predictions_are_ranked_on_jvm(spark, tmp_path, large):
    rng = np.random.default_rng(6)
    users = rng.integers(40, size=900) * (rng.random(900) > 0.4)
    pairs = list(zip(users.tolist(), rng.integers(90, size=900).tolist()))
    data = write_tables(
        tmp_path,
        ratings=[
            (user, item, 1.0 + (user + item) % 5, 0) for user, item in pairs[:600]
        ],
        score_requests=[(n, *pair, START_TIME) for n, pair in enumerate(pairs[600:])],
        item_factors=list(enumerate(rng.normal(size=(90, 10)).tolist())),
    )
    explanations_df = explain_predictions(spark, data.folder)
    assert "user_id_salt_1" in get_physical_plan(
        explanations_df
    ) and "Arrow" not in get_physical_plan(explanations_df)
    assert_same_rows(explanations_df, brute.explain_predictions(data))


def test_candidates_are_not_replicated_when_shards_saturate_cores(spark):
    queries_df = spark.range(10)
    candidates_df = spark.range(160 * spark.sparkContext.defaultParallelism)
    with configured(spark, {GROUP_ROWS: 160, PARTITIONS: 2000}):
        assert (
            search._Tiling.of(queries_df, candidates_df).candidates.first().blocks == 1
        )


def test_packed_tile_strip_compresses_well_for_shuffle():
    rng = np.random.default_rng(0)
    corating_counts = rng.poisson(0.5, (200, 2000))
    strip = corating._TileStrip(
        0,
        0,
        0,
        corating_counts,
        corating_counts * rng.integers(1, 100, corating_counts.shape) / 4,
    )
    (row,) = strip.pack().to_pylist()
    compressed = pa.compress(row["cells"] + row["common"] + row["cosine"], "lz4")
    assert len(compressed) < 5 * np.count_nonzero(corating_counts)
