"""Tests for idempotent reruns, crash recovery and restarts of persisted tables and models."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tastegrid import AlsParams, Model
from tastegrid.operators.als import fit_als
from tastegrid.operators.factors import merge_updates
from tastegrid.operators.lifecycle import fit_with_checkpoints, promote_if_better
from tastegrid.plans import preparation, serving, training, vectors
from tastegrid.sources.models import ModelRegistry, load_model, save_model
from tastegrid.sources.storage import Folder, cut_lineage, shared_folder
from tastegrid.sources.tables import TableReader
from tastegrid.sources.versions import VersionStore, publish, read_published
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.session import table

SHORT_FIT_PARAMS = AlsParams(rank=2, iterations=3)


@pytest.fixture
def crash_before_manifest(monkeypatch):
    """Return a runner that crashes a job after it writes data but before it commits the manifest."""

    def run(job):
        def crash(*_args):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move_in", crash)
            job()

    return run


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    with pytest.raises(PySparkException):
        publish(spark.range(100).filter(assert_true(col("id") < 99).isNull()), path)
    assert_same_rows(read_published(spark, path), spark.range(3))
    publish(spark.range(5), path)
    assert_same_rows(read_published(spark, path), spark.range(5))
    assert_same_rows(VersionStore(spark, path).get(1).read(), spark.range(3))


def test_checkpoints_are_written_to_shared_storage(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    cut_lineage(spark.range(3))
    assert set(shared_dir.iterdir()) - paths_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (preparation.upsert_latest_ratings, ""),
        (vectors.merge_factor_updates, "user_factors"),
        (vectors.refresh_touched_users, ""),
        (serving.recommend_unseen_items, ""),
    ],
)
def test_jobs_are_atomic_and_idempotent(
    spark, odd, tmp_path, crash_before_manifest, job, stored
):
    def read_current():
        return read_published(spark, str(tmp_path / stored)).drop("outcome")

    first_run_rows = job(spark, odd.folder, str(tmp_path)).drop("outcome").collect()
    crash_before_manifest(lambda: job(spark, odd.folder, str(tmp_path)))
    assert_same_rows(read_current(), first_run_rows)
    job(spark, odd.folder, str(tmp_path))
    assert_same_rows(read_current(), first_run_rows)


def test_invalid_updates_are_quarantined(spark, odd, tmp_path):
    vectors.merge_factor_updates(spark, odd.folder, str(tmp_path))
    quarantine_df = read_published(spark, str(tmp_path / "quarantine"))
    reason_counts_df = quarantine_df.distinct().groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        "missing": 2,
        "wrong_length": 6,
        "not_finite": 6,
    }


def test_out_of_order_update_does_not_overwrite_newer_value(spark):
    factors_df = table(spark, "user_factors", [(1, [0.0])])
    for run_no, value in ((5, 5.0), (4, 9.0)):
        update_df = table(spark, "user_factor_updates", [(1, run_no, [value])])
        factors_df = merge_updates(factors_df, update_df, 1)
    assert_same_rows(factors_df, [(1, [5.0], 5)])


def test_splits_and_id_mappings_are_independently_readable(spark, odd, tmp_path):
    preparation.split_ratings(spark, odd.folder, str(tmp_path / "splits"))
    (partition_dir,) = tmp_path.glob("splits/data/*/rows/split=test")
    assert spark.read.parquet(str(partition_dir)).count() == len(
        brute.split(odd.ratings, "test")
    )
    preparation.compact_ids(spark, odd.folder, str(tmp_path))
    for side in ("user", "item"):
        ids = sorted(set(odd.ratings[f"{side}_id"]))
        mapping_df = read_published(spark, str(tmp_path / f"{side}s"))
        assert_same_rows(mapping_df, zip(ids, range(len(ids))))


def test_model_save_load_round_trip(spark, odd, tmp_path):
    base_model = TableReader(spark, odd.folder).model()
    model = replace(base_model, params=AlsParams(8, offset_reg=2.0), mean=3.5)
    save_model(model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert (loaded_model.params, loaded_model.mean) == (model.params, model.mean)
    assert_same_rows(loaded_model.as_table(), model.as_table(), 0)


def test_resumed_fit_matches_uninterrupted_fit(
    spark, odd, tmp_path, crash_before_manifest, any_size
):
    ratings_df = TableReader(spark, odd.folder).ratings()
    path = str(tmp_path)
    fit_with_checkpoints(ratings_df, path, SHORT_FIT_PARAMS, stop_after=1)
    crash_before_manifest(
        lambda: fit_with_checkpoints(ratings_df, path, SHORT_FIT_PARAMS)
    )
    for _ in range(2):
        log_df = fit_with_checkpoints(ratings_df, path, SHORT_FIT_PARAMS)
        assert_same_rows(log_df.drop("mse"), [(1, 1), (2, 2), (3, 2)])
    assert VersionStore(spark, path).last_number() == 3
    assert_same_rows(
        load_model(spark, path).as_table(),
        fit_als(ratings_df, SHORT_FIT_PARAMS).as_table(),
    )


def test_resume_rejects_mismatched_checkpoint(spark, odd, tmp_path):
    ratings_df = TableReader(spark, odd.folder).ratings()
    path = str(tmp_path)
    fit_with_checkpoints(ratings_df, path, SHORT_FIT_PARAMS, stop_after=1)
    with pytest.raises(ValueError, match="parameters"):
        fit_with_checkpoints(ratings_df, path, replace(SHORT_FIT_PARAMS, reg=0.5))
    with pytest.raises(ValueError, match="ratings"):
        fit_with_checkpoints(ratings_df.filter("user_id > 0"), path, SHORT_FIT_PARAMS)
    assert VersionStore(spark, path).last_number() == 1


def test_early_stopping_saves_best_iteration(spark, odd, tmp_path):
    learning_curve_df = training.fit_with_early_stopping(
        spark, odd.folder, str(tmp_path)
    )
    best_iteration = learning_curve_df.filter("best").first().iteration
    assert best_iteration < learning_curve_df.count()
    expected = brute.fit(brute.split(odd.ratings, "train"), best_iteration, reg=0.1)
    assert_same_rows(
        load_model(spark, str(tmp_path)).as_table(), brute.stack_factors(*expected)
    )


def test_model_selection_saves_best_model(spark, odd, tmp_path):
    best = training.select_best_model(spark, odd.folder, str(tmp_path)).first()
    saved_model = load_model(spark, str(tmp_path))
    assert saved_model.params == AlsParams(best.rank, best.reg, best.iterations)
    train_ratings = brute.split(odd.ratings, "train")
    expected = brute.fit(train_ratings, best.iterations, rank=best.rank, reg=best.reg)
    assert_same_rows(saved_model.as_table(), brute.stack_factors(*expected))


def test_promotes_only_strictly_better_model(spark, tmp_path, crash_before_manifest):
    def make_model(prediction: float) -> Model:
        users_df = table(spark, "user_factors", [(1, [prediction**0.5])])
        items_df = table(spark, "item_factors", [(1, [prediction**0.5])])
        return Model(users_df, items_df, AlsParams(rank=1))

    registry = ModelRegistry(spark, str(tmp_path))
    recent_df = table(spark, "ratings", [(1, 1, 4.0, 0)])
    registry.promote(registry.add(make_model(1.0)))
    assert not promote_if_better(registry, make_model(1.0), recent_df).first().promoted
    crash_before_manifest(
        lambda: promote_if_better(registry, make_model(4.0), recent_df)
    )
    assert registry.current_number() == 1
    assert_same_rows(
        promote_if_better(registry, make_model(4.0), recent_df), [(1, 9.0, 0.0, True)]
    )
    current_model = registry.load(registry.current_number())
    assert_same_rows(current_model.as_table(), make_model(4.0).as_table())
