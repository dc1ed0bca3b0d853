"""Tests that no task aggregates or sorts an entire input split, regardless of split size."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tastegrid import Model
from tastegrid.operators import (
    attacks,
    cleaning,
    metrics,
    profile,
    scoring,
    skew,
    splits,
)
from tastegrid.plans import steps
from tastegrid.sources import text
from tastegrid.sources.storage import cut_lineage
from tests.support.compare import assert_same_rows
from tests.support.data import write_tables
from tests.support.session import largest_partition_share, get_physical_plan


@pytest.fixture
def ratings(spark):
    """Return 6,000 scored ratings in two input splits."""
    columns = "id % 1000 user_id", "id % 77 item_id", "double(id % 5) rating", "id ts"
    return cut_lineage(spark.range(0, 6000, 1, 2).selectExpr(*columns, "3D prediction"))


def capture_checkpoint_plans(monkeypatch, module) -> list[str]:
    """Return a list that collects the physical plan of each DataFrame the module checkpoints."""
    plans = []

    def cut_lineage_spy(df):
        plans.append(get_physical_plan(df))
        return cut_lineage(df)

    monkeypatch.setattr(module, "cut_lineage", cut_lineage_spy)
    return plans


def assert_shuffled_first(plan: str):
    """Assert that each scan feeds a shuffle with no aggregation or sort in between."""
    *branches, _ = plan.split("Scan ")
    assert branches
    for branch in branches:
        _, exchange, map_side_plan = branch.rpartition("Exchange ")
        assert (
            exchange
            and "Aggregate" not in map_side_plan
            and "Sort" not in map_side_plan
        )


@pytest.mark.parametrize("key", ["user_id", "if(ts % 2 = 0, NULL, user_id)"])
def test_repartition_by_keys_bounds_partition_size_even_with_hot_key(
    ratings, large, monkeypatch, key
):
    monkeypatch.setattr(skew, "_TASK_ROWS", 100)
    df = ratings.selectExpr(f"{key} AS key", "ts")
    repartitioned_df = skew.repartition_by_keys(df, "key")
    assert (
        repartitioned_df.rdd.getNumPartitions() >= 60
        and largest_partition_share(repartitioned_df) < 0.1
    )
    assert_same_rows(repartitioned_df, df)


def test_suspicious_accounts_are_aggregated_after_shuffle(ratings, monkeypatch):
    plans = capture_checkpoint_plans(monkeypatch, attacks)
    attacks.find_suspicious_accounts(ratings)
    assert_shuffled_first(*plans)


def test_join_actual_predicted_shuffles_each_side_once(ratings):
    plan = get_physical_plan(scoring.join_actual_predicted(ratings, ratings))
    assert_shuffled_first(plan)
    assert plan.count("Exchange hashpartitioning") == 2


def test_matrix_cells_are_counted_after_shuffle(ratings):
    plan = get_physical_plan(profile.matrix_shape(ratings).drop("n_skipped"))
    assert_shuffled_first(plan)


def test_upsert_sorts_each_side_once(ratings):
    plan = get_physical_plan(cleaning.upsert_ratings(ratings, ratings))
    assert_shuffled_first(plan)
    assert plan.count("Sort [") == 2


def test_held_out_pairs_are_counted_after_shuffle(ratings, monkeypatch):
    plans = capture_checkpoint_plans(monkeypatch, profile)
    profile.cold_start_counts(ratings)
    assert_shuffled_first(plans[0])


def test_tiers_use_concurrent_writers_instead_of_sorting(
    spark, ratings, tmp_path, monkeypatch
):
    writer_limits = []
    original_write = DataFrameWriter.text

    def write_spy(*args, **options):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(*args, **options)

    monkeypatch.setattr(DataFrameWriter, "text", write_spy)
    tiers_df = splits.user_prefix_subsets(ratings)
    text.write_ratings(tiers_df, str(tmp_path), ["tier"])
    assert writer_limits[0] > 5
    written_df = text.read_written_ratings(spark, str(tmp_path), ["tier int"])
    assert_same_rows(written_df, tiers_df.select(written_df.columns))


def test_predict_joins_vectors_in_bounded_partitions(
    spark, ratings, large, monkeypatch
):
    monkeypatch.setattr(skew, "_TASK_ROWS", 80)
    vectors_df = spark.range(1000).selectExpr("id", "array_repeat(0.5D, 10)")
    model = Model(
        vectors_df.toDF("user_id", "features"), vectors_df.toDF("item_id", "features")
    )
    scored_df = scoring.predict(model, ratings.drop("prediction"), "drop")
    assert (
        scored_df.rdd.getNumPartitions() >= 75
        and largest_partition_share(scored_df) < 0.1
    )
    assert_same_rows(metrics.mean_squared_error(scored_df), [(6000, 2.25, 1.5)])


def test_preview_shuffles_are_sized_by_row_count(spark, tmp_path, large, monkeypatch):
    monkeypatch.setattr(skew, "_TASK_ROWS", 10)
    vectors = [(key, [key / 64] * 10) for key in range(40)]
    rows = [(n % 40, n % 37, float(n % 5), n) for n in range(700)]
    data = write_tables(
        tmp_path, ratings=rows, user_factors=vectors, item_factors=vectors
    )
    preview_df = steps.preview_predictions(spark, data.folder)
    assert set(
        re.findall(r"hashpartitioning\(.*?, (\d+)\)", get_physical_plan(preview_df))
    ) == {"70"}
    assert_same_rows(preview_df, data.query(steps.PREVIEW_SQL))


def test_preview_shuffles_stay_bounded_with_hot_pair(
    spark, tmp_path, large, monkeypatch
):
    monkeypatch.setattr(skew, "_TASK_ROWS", 10)
    vectors = [(key, [key / 64] * 10) for key in range(40)]
    rows = [(n % 40, n % 37, float(n % 5), n) for n in range(500)]
    rows += [(3, 3, float(n % 2), n) for n in range(200)]
    data = write_tables(
        tmp_path, ratings=rows, user_factors=vectors, item_factors=vectors
    )
    preview_df = steps.preview_predictions(spark, data.folder)
    assert set(
        re.findall(r"hashpartitioning\(.*?, (\d+)\)", get_physical_plan(preview_df))
    ) == {"70"}
    assert_same_rows(preview_df, data.query(steps.PREVIEW_SQL))
    pairs_df = steps.join_actual_predicted(spark, data.folder)
    assert_same_rows(pairs_df, data.query(steps.COUNTED_PAIRS_SQL))
