"""Tests that training avoids unnecessary storage, shuffles and computation."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tastegrid import AlsParams, Model
from tastegrid.functions import ridge
from tastegrid.operators import lifecycle, tuning
from tastegrid.operators.als import Trial, open_matrix
from tastegrid.operators.als.block import Block
from tastegrid.operators.als.blocked import BlockedMatrix, partition_cells_by_user
from tastegrid.operators.als.matrix import merge_cells, ratings_to_cells
from tastegrid.operators.splits import split_number
from tastegrid.plans import training
from tastegrid.settings import configured
from tastegrid.sources.models import ModelRegistry, load_model
from tastegrid.sources.tables import TableReader
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.data import write_tables
from tests.support.session import get_physical_plan, list_scratch_tables, table


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write a dataset of 900 random ratings by 40 users on 30 items."""
    samples = (
        np.random.default_rng(0)
        .integers([0, 0, 1, 0], [40, 30, 11, 99], (900, 4))
        .tolist()
    )
    rows = [(user, item, half_stars / 2, ts) for user, item, half_stars, ts in samples]
    return write_tables(tmp_path_factory.mktemp("history"), ratings=rows)


@pytest.fixture
def cells():
    """Return 50,000 cells for 5,000 users with 64-bit IDs; every 50th aggregates three ratings."""
    rng = np.random.default_rng(0)
    counts = np.where(np.arange(50_000) % 50, 1, 3)
    columns = {
        "user_id": 2**40 + np.arange(len(counts)) // 10,
        "item_id": 2**40 + rng.integers(500, size=len(counts)),
        "part": rng.integers(3, size=len(counts), dtype=np.int32),
        "n": counts,
        "total": counts * (rng.integers(1, 11, len(counts)) / 2 - 3.3),
        "spread": (counts - 1) / 3,
    }
    return pa.record_batch(columns)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[str]:
    """Record the column names of every checkpointed DataFrame."""
    dataframe_cls = type(spark.range(0))
    column_names = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        column_names.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return column_names


@pytest.fixture
def many_ratings() -> list[tuple]:
    """Return 6,000 ratings by 200 users with 64-bit IDs."""
    return [(2**40 * (1 + i // 30), i % 47, (1 + i % 9) / 2, i) for i in range(6000)]


@pytest.fixture
def laid_out_bytes(monkeypatch) -> list[int]:
    """Record the total block size in bytes of each BlockedMatrix when it is released."""
    original_release = BlockedMatrix.release
    sizes = []

    def release_spy(matrix):
        sizes.append(matrix._blocks.selectExpr("sum(length(block))").first()[0])
        original_release(matrix)

    monkeypatch.setattr(BlockedMatrix, "release", release_spy)
    return sizes


def pack_block(cells: pa.RecordBatch) -> bytes:
    return Block.pack(cells, np.unique(cells["item_id"]))


def test_block_encoding_is_compact_and_lossless(cells):
    assert len(pack_block(cells)) < 8 * len(cells)
    unpacked = Block.unpack(pa.scalar(pack_block(cells)))
    assert pa.record_batch(unpacked.cell_columns(slice(None))).equals(cells)


def test_best_model_is_saved_without_checkpoint(spark, history, tmp_path, checkpointed):
    best = training.select_best_model(spark, history.folder, str(tmp_path)).first()
    assert "features" not in checkpointed
    train = brute.split(history.ratings, "train")
    expected = brute.fit(train, best.iterations, rank=best.rank, reg=best.reg)
    assert_same_rows(
        load_model(spark, str(tmp_path)).as_table(), brute.stack_factors(*expected)
    )


def test_grid_search_trials_reuse_block_layout(cells, monkeypatch):
    def solve_users(block: Block, trial: Trial) -> np.ndarray:
        return block.solve_users(
            trial, np.random.default_rng(0).random((500, trial.params.width))
        )

    grid_trials = [Trial(params) for params in tuning.parameter_grid()]
    other_trials = [Trial(parts=(1, 2)), Trial(AlsParams(confidence=2.0), (1, 2))]
    baselines = [
        solve_users(Block.unpack(pa.scalar(pack_block(cells))), trial)
        for trial in grid_trials + other_trials
    ]
    monkeypatch.setattr(
        ridge, "_similar_runs", layout_spy := Mock(wraps=ridge._similar_runs)
    )
    shared_block = Block.unpack(pa.scalar(pack_block(cells)))
    for trial, expected in zip(grid_trials + other_trials, baselines):
        np.testing.assert_allclose(
            solve_users(shared_block, trial), expected, atol=1e-10
        )
    assert layout_spy.call_count == 1 + len(other_trials)


def test_biased_model_is_saved_with_mean_without_checkpoint(
    spark, history, tmp_path, checkpointed
):
    predictions_df = training.learn_biased_model(spark, history.folder, str(tmp_path))
    assert predictions_df.dropna().count() == len(brute.split(history.ratings, "test"))
    assert "features" not in checkpointed
    mean = brute.split(history.ratings, "train").rating.mean()
    assert load_model(spark, str(tmp_path)).mean == pytest.approx(mean)


def test_block_errors_are_preaggregated_by_fit_and_split(spark, history):
    # The test split contains only an unseen user, so its MSE is null.
    rows = [
        *history.ratings.query("ts % 10 < 8").itertuples(index=False),
        (99, 0, 1.0, 9),
    ]
    param_sets = [
        AlsParams(3, 0.1, 2, weighted_reg=weighted) for weighted in (False, True)
    ]
    expected = []
    for fit_index, params in enumerate(param_sets):
        train = brute.split(history.ratings, "train")
        model = brute.fit(train, 2, rank=3, reg=0.1, weighted=params.weighted_reg)
        for split_index, split_name in enumerate(brute.SPLITS[:2]):
            errors = brute.squared_errors(
                split := brute.split(history.ratings, split_name), *model
            )
            expected.append(
                (fit_index, split_index, len(split), len(errors), brute.mean(errors))
            )
        expected.append((fit_index, 2, 1, 0, None))
    trials = [Trial(params) for params in param_sets]
    with open_matrix(
        table(spark, "ratings", rows), trials, split_number(), 1
    ) as matrix:
        fits = matrix.finish(matrix.start())
        assert matrix._error_terms(fits, None).count() == len(expected)
        errors = matrix.errors(fits).select(
            "fit", "part", "n_ratings", "n_scored", "mse"
        )
        assert_same_rows(errors, expected)


def test_duplicate_ratings_are_merged_without_hash_aggregate(spark, history):
    ratings_df = (
        TableReader(spark, history.folder).ratings().withColumn("part", split_number())
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        merged_df = partition_cells_by_user(ratings_df, 3, lot_rows=10)
        assert "Aggregate" not in get_physical_plan(merged_df)
        assert merged_df.filter("n > 2 AND spread > 0").count() > 0
        assert_same_rows(merged_df, merge_cells(ratings_to_cells(ratings_df)))


def test_cholesky_fixes_masked_components_at_zero_without_mutating_matrices():
    rng = np.random.default_rng(0)
    x = rng.random((50, 8, 5))
    b = rng.random((5, 50))
    free_mask = rng.random((5, 50)) < 0.6
    a = (x.mT @ x + np.eye(5)).T.copy()
    a.flags.writeable = False
    solutions = ridge._solve_cholesky(a, b, 1.0, free_mask)
    assert not solutions[~free_mask].any()
    for lhs, rhs, mask, solution in zip(a.T, b.T, free_mask.T, solutions.T):
        np.testing.assert_allclose(
            solution[mask], np.linalg.solve(lhs[mask][:, mask], rhs[mask])
        )


def test_initial_and_resumed_runs_use_compact_blocks(
    spark, tmp_path, many_ratings, laid_out_bytes
):
    data = write_tables(tmp_path, ratings=many_ratings)
    output_dir = str(tmp_path / "output")
    training.resume_fit_after_stop(
        spark, data.folder, output_dir, AlsParams(3, 0.1, 2), stop_after=1
    )
    assert len(laid_out_bytes) == 2 and max(laid_out_bytes) < 7 * len(many_ratings)
    expected = brute.stack_factors(*brute.fit(data.ratings, 2, rank=3, reg=0.1))
    assert_same_rows(load_model(spark, f"{output_dir}/model").as_table(), expected)


def test_subsets_share_one_compact_blocked_matrix(spark, many_ratings, laid_out_bytes):
    report_df = tuning.subset_errors(
        table(spark, "ratings", many_ratings), AlsParams(3, 0.1, 1)
    )
    expected = [(tier, 1200 * tier, 40 * tier, 47) for tier in range(1, 6)]
    assert_same_rows(report_df.drop("mse"), expected)
    assert len(laid_out_bytes) == 1 and laid_out_bytes[0] < 7 * len(many_ratings)


def test_converged_model_is_saved_without_checkpoint(
    spark, history, tmp_path, checkpointed
):
    curve_df = training.fit_until_converged(spark, history.folder, str(tmp_path))
    assert "features" not in checkpointed
    saved_model = load_model(spark, str(tmp_path))
    assert saved_model.params.iterations == curve_df.count()
    assert_same_rows(
        saved_model.as_table(),
        brute.stack_factors(*brute.fit(history.ratings, curve_df.count())),
    )


def test_model_comparison_scans_ratings_once(spark, history, tmp_path, large):
    def make_constant_model(value: float) -> Model:
        vectors = [(key, [value] * 10) for key in range(40)]
        return Model(
            table(spark, "user_factors", vectors), table(spark, "item_factors", vectors)
        )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ratings_df = TableReader(spark, history.folder).ratings()
    rows_read = spark.sparkContext.accumulator(0)
    registry = ModelRegistry(spark, str(tmp_path))
    scratch_before = list_scratch_tables(spark)
    registry.promote(registry.add(make_constant_model(0.0)))
    recent_df = ratings_df.mapInArrow(count_rows, ratings_df.schema)
    result_df = lifecycle.promote_if_better(
        registry, make_constant_model(0.5), recent_df
    )
    expected_mses = (
        ((history.ratings.rating - prediction) ** 2).mean() for prediction in (0, 2.5)
    )
    assert_same_rows(result_df, [(900, *expected_mses, True)])
    assert rows_read.value == 900 and list_scratch_tables(spark) == scratch_before
