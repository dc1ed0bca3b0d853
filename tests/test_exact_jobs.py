"""Tests that compare each exact job with its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastegrid.operators.als import Fit
from tastegrid.plans import (
    archive,
    backfills,
    evaluation,
    preparation,
    serving,
    steps,
    training,
    upkeep,
    vectors,
)
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.session import LARGE_DATA_CONF, get_physical_plan

REFERENCE_SQL = {
    archive.validate_rating_files: archive.FILE_REPORT_SQL,
    archive.quarantine_bad_lines: archive.BAD_LINES_SQL,
    archive.load_rating_files: archive.LOADED_RATINGS_SQL,
    archive.repair_rating_files: archive.REPAIRED_LINES_SQL,
    archive.cut_nested_subsets: archive.NESTED_SUBSETS_SQL,
    preparation.matrix_shape: preparation.MATRIX_SHAPE_SQL,
    preparation.audit_repeated_pairs: preparation.REPEATED_PAIRS_SQL,
    preparation.cold_start_audit: preparation.COLD_START_SQL,
    preparation.split_ratings: preparation.SPLIT_RATINGS_SQL,
    preparation.split_by_recency: preparation.RECENCY_SPLIT_SQL,
    preparation.ratings_by_user: preparation.USER_LISTS_SQL,
    preparation.ratings_by_item: preparation.ITEM_LISTS_SQL,
    preparation.compact_ids: preparation.COMPACT_IDS_SQL,
    preparation.export_and_append_ratings: preparation.EXPORTED_RATINGS_SQL,
    preparation.upsert_latest_ratings: preparation.UPSERTED_RATINGS_SQL,
    vectors.init_factors: vectors.INITIAL_VECTORS_SQL,
    vectors.normal_equations: vectors.NORMAL_EQUATIONS_SQL,
    vectors.merge_factor_updates: vectors.MERGED_UPDATES_SQL,
    serving.predict_requests: serving.REQUEST_PREDICTIONS_SQL,
    serving.score_all_items: serving.CATALOGUE_SCORES_SQL,
    serving.recommend_to_cold_users: serving.POPULAR_LISTS_SQL,
    serving.similar_items_by_ratings: serving.CORATED_ITEMS_SQL,
    evaluation.stored_model_error: evaluation.MODEL_ERROR_SQL,
    evaluation.error_by_item: evaluation.ITEM_ERROR_SQL,
    evaluation.error_by_user_activity: evaluation.ACTIVITY_ERROR_SQL,
    evaluation.prediction_calibration: evaluation.CALIBRATION_SQL,
    evaluation.baseline_errors: evaluation.BASELINE_ERRORS_SQL,
    evaluation.detect_rating_attacks: evaluation.SUSPICIOUS_ACCOUNTS_SQL,
    upkeep.audit_stored_model: upkeep.VECTOR_AUDIT_SQL,
    backfills.stream_ingest_rating_files: backfills.INGESTED_RATINGS_SQL,
    backfills.stream_clean_feed: backfills.EVENT_STATUS_SQL,
    backfills.stream_upsert_ratings: backfills.WINNING_EVENTS_SQL,
    backfills.stream_error_by_hour: backfills.HOURLY_ERROR_SQL,
    backfills.stream_trending_items: backfills.TRENDING_ITEMS_SQL,
    backfills.stream_join_actual_predicted: backfills.MATCHED_REQUESTS_SQL,
    steps.read_lines: steps.FILE_LINES_SQL,
    steps.count_lines: steps.LINE_COUNT_SQL,
    steps.drop_header: steps.HEADERLESS_LINES_SQL,
    steps.parse_ratings: steps.RATINGS_WITH_SOURCE_SQL,
    steps.with_time_bucket: steps.TIME_BUCKETS_SQL,
    steps.id_bounds: steps.ID_BOUNDS_SQL,
    steps.user_prefix_subsets: steps.HISTORY_SUBSETS_SQL,
    steps.write_ratings: steps.EXPORTED_SPLITS_SQL,
    steps.predict: steps.HISTORY_PREDICTIONS_SQL,
    steps.write_predictions: steps.SAVED_PREDICTIONS_SQL,
    steps.join_actual_predicted: steps.COUNTED_PAIRS_SQL,
    steps.mean_squared_error: steps.PAIR_ERROR_SQL,
    steps.preview_predictions: steps.PREVIEW_SQL,
}
BRUTE_FORCE_JOBS = [
    archive.train_and_report_error,
    archive.train_count_and_preview,
    archive.train_and_save_predictions,
    archive.train_with_holdout,
    archive.train_on_each_subset,
    preparation.prune_sparse_ids,
    preparation.rating_graph_components,
    vectors.update_user_factors,
    vectors.update_item_factors,
    vectors.refresh_touched_users,
    training.fit_and_evaluate,
    training.fit_and_save_model,
    training.resume_fit_after_stop,
    training.fit_until_converged,
    training.fit_with_early_stopping,
    training.grid_search,
    training.select_best_model,
    training.cross_validate,
    training.fit_weighted_lambda,
    training.fit_implicit_feedback,
    training.warm_start_refit,
    training.retrain_and_promote,
    serving.recommend_top_items,
    serving.recommend_unseen_items,
    serving.train_and_recommend,
    serving.top_users_per_item,
    serving.fold_in_new_users,
    serving.explain_predictions,
    serving.similar_items_by_factors,
    evaluation.ranking_metrics,
    evaluation.recommendation_exposure,
    evaluation.recommendation_churn,
    upkeep.reduce_model_rank,
    upkeep.erase_users,
    backfills.stream_user_factors,
    steps.fit_als,
    steps.best_params,
    steps.merge_factors,
]
JOBS = [*REFERENCE_SQL, *BRUTE_FORCE_JOBS]

JOBS_REQUIRING_RATINGS = [
    archive.train_and_report_error,
    training.fit_and_evaluate,
    training.fit_and_save_model,
    training.resume_fit_after_stop,
    steps.fit_als,
]
# Ten iterations are slow on the shuffle path, so these jobs run only one when testing that path.
FULL_FIT_JOBS = [
    *(
        job
        for job in BRUTE_FORCE_JOBS
        if job.__module__ in (archive.__name__, training.__name__)
    ),
    serving.train_and_recommend,
    steps.fit_als,
    steps.best_params,
]
CASES = [
    *((job, "supplied") for job in JOBS),
    *((job, "odd") for job in JOBS),
    *((job, "odd_without_broadcasts") for job in JOBS if job not in FULL_FIT_JOBS),
    *((job, "empty") for job in JOBS if job not in JOBS_REQUIRING_RATINGS),
]


def assert_matches_reference(spark, job, data):
    result_df = job(spark, data.folder)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)
    if job in REFERENCE_SQL:
        expected = data.query(REFERENCE_SQL[job])
        assert result_df.columns == expected.column_names
    else:
        expected = getattr(brute, job.__name__)(data)
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def checks(request, spark, supplied, odd, empty):
    """Yield a future per selected case. Cases run concurrently because small jobs mostly wait."""
    datasets = {
        "supplied": supplied,
        "odd": odd,
        "odd_without_broadcasts": odd,
        "empty": empty,
    }

    def run_case(job, dataset_name):
        session = spark.newSession()
        for name, value in (
            LARGE_DATA_CONF.items() if dataset_name == "odd_without_broadcasts" else ()
        ):
            session.conf.set(name, value)
        assert_matches_reference(session, job, datasets[dataset_name])

    selected = (item for item in request.session.items if "checks" in item.fixturenames)
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference(checks, job, tables):
    checks[job, tables].result()


def test_training_results_match_with_and_without_broadcasts(spark, odd, monkeypatch):
    def assert_same_result(job):
        session = spark.newSession()
        for name, value in LARGE_DATA_CONF.items():
            session.conf.set(name, value)
        assert_same_rows(job(session, odd.folder), job(spark, odd.folder))

    monkeypatch.setattr(Fit, "done", property(lambda fit: fit.iteration >= 1))
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(assert_same_result, FULL_FIT_JOBS))


@pytest.mark.parametrize("job", JOBS_REQUIRING_RATINGS)
def test_fit_raises_on_empty_ratings(spark, empty, job):
    with pytest.raises(ValueError, match="no ratings"):
        job(spark, empty.folder)
