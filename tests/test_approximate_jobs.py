"""Tests that jobs without a single exact result meet their accuracy guarantees."""

import numpy as np
import pandas as pd
import pytest

from tastegrid.operators.segments import cluster_users
from tastegrid.operators.similarity import approx_nearest_by_cosine
from tastegrid.plans import backfills, evaluation, preparation, serving, training
from tastegrid.settings import PARTITIONS, configured
from tastegrid.sources.models import load_model
from tastegrid.sources.versions import read_published
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.data import DataFolder, write_tables
from tests.support.session import table


@pytest.fixture(params=["odd", "sf0.01"])
def data(request, data_root) -> DataFolder:
    """Provide each test dataset. Approximation error only appears with a few thousand users."""
    if request.param == "odd":
        return request.getfixturevalue("odd")
    return DataFolder(data_root / request.param)


def check_and_compute_recall(top_k_df, exact_rows, queries, candidates) -> float:
    """Assert top-k lists are complete, sorted and correctly scored; return tie-aware recall."""
    rows = sorted(map(tuple, top_k_df.collect()))
    exact_rows = list(exact_rows)
    assert [row[:2] for row in rows] == sorted(row[:2] for row in exact_rows)
    assert len({(query, candidate) for query, _, candidate, _ in rows}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    scores = [queries[query] @ candidates[candidate] for query, _, candidate, _ in rows]
    np.testing.assert_allclose([row[3] for row in rows], scores, atol=1e-12)
    kth_scores = {query: score for query, _, _, score in exact_rows}
    return np.mean([score >= kth_scores[query] - 1e-9 for query, _, _, score in rows])


def test_approx_top_items_meets_recall_target(spark, data):
    top_k_df = serving.approx_top_items(spark, data.folder)
    assert (
        check_and_compute_recall(
            top_k_df, brute.recommend_top_items(data), data.users, data.items
        )
        >= 0.95
    )


def test_approx_similar_users_meets_recall_target(spark, data):
    top_k_df = serving.approx_similar_users(spark, data.folder)
    normalized = brute.unit_vectors(data.users)
    assert (
        check_and_compute_recall(
            top_k_df, brute.cosine_neighbours(data.users), normalized, normalized
        )
        >= 0.9
    )
    assert top_k_df.where("user_id = similar_user_id").isEmpty()


def test_similar_users_recall_with_isotropic_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(3).normal(size=(6000, 10))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix))
    users_df = table(spark, "user_factors", enumerate(matrix.tolist()))
    top_k_df = approx_nearest_by_cosine(users_df, "user", 10)
    normalized = brute.unit_vectors(vectors)
    assert (
        check_and_compute_recall(
            top_k_df, brute.cosine_neighbours(vectors), normalized, normalized
        )
        >= 0.9
    )


def test_users_in_sparse_cells_get_k_neighbours(spark):
    matrix = np.ones((2000, 10))
    # Ten outliers are too few to fill each other's top-10 lists, regardless of cell assignment.
    matrix[:10] = np.random.default_rng(4).normal(size=(10, 10)) - 3
    vectors = dict(enumerate(matrix))
    users_df = table(spark, "user_factors", enumerate(matrix.tolist()))
    top_k_df = approx_nearest_by_cosine(users_df, "user", 10)
    normalized = brute.unit_vectors(vectors)
    assert (
        check_and_compute_recall(
            top_k_df, brute.cosine_neighbours(vectors), normalized, normalized
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [serving.approx_top_items, serving.approx_similar_users]
)
def test_approx_top_k_is_independent_of_partition_count(spark, data_root, job):
    def run_job(num_partitions):
        split_conf = {"spark.sql.files.maxPartitionBytes": 2**21 // num_partitions}
        with configured(spark, {PARTITIONS: num_partitions, **split_conf}):
            return sorted(job(spark, str(data_root / "sf0.01")).collect())

    assert run_job(4) == run_job(8) == run_job(64)


def test_approx_distinct_raters_is_within_tolerance(spark, data):
    estimates_df = preparation.approx_distinct_raters(spark, data.folder)
    rows = {row.item_id: row[1:] for row in estimates_df.collect()}
    raters_by_item = {
        None: data.ratings.user_id,
        **dict(list(data.ratings.groupby("item_id").user_id)),
    }
    assert rows.keys() == raters_by_item.keys()
    for item, users in raters_by_item.items():
        assert rows[item] == (
            len(users),
            pytest.approx(users.nunique(), rel=0.03, abs=1),
        )


def test_error_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    errors = np.sort(
        np.sqrt(brute.squared_errors(data.ratings, data.users, data.items))
    )
    rows = sorted(evaluation.approx_error_quantiles(spark, data.folder).collect())
    assert [row[:2] for row in rows] == [
        (p, len(errors)) for p in (25, 50, 75, 90, 95, 99)
    ]
    for percentile, n, value in rows:
        ranks = np.flatnonzero(np.isclose(errors, value, rtol=0, atol=1e-12)) + 1
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_nonnegative_factors_explain_most_of_the_variance(spark, data):
    rows = training.learn_nonnegative_factors(spark, data.folder).collect()
    users = {row.id: np.array(row.features) for row in rows if row.side == "user"}
    items = {row.id: np.array(row.features) for row in rows if row.side == "item"}
    assert len(rows) == len(users) + len(items)
    assert (users.keys(), items.keys()) == (
        set(data.ratings.user_id),
        set(data.ratings.item_id),
    )
    assert all(len(row.features) == 10 and min(row.features) >= 0 for row in rows)
    assert (
        np.mean(brute.squared_errors(data.ratings, users, items))
        < data.ratings.rating.var() / 2
    )


def test_biased_model_outperforms_bias_only_baseline(spark, data_root, tmp_path):
    data = DataFolder(data_root / "sf0.01")
    predictions_df = training.learn_biased_model(spark, data.folder, str(tmp_path))
    test_ratings = brute.split(data.ratings, "test")
    assert_same_rows(
        predictions_df.drop("prediction"), test_ratings.itertuples(index=False)
    )
    baselines = data.query(evaluation.BASELINE_ERRORS_SQL).to_pandas()
    baseline_mse = baselines.set_index(["baseline", "split"]).mse["item_user", "test"]
    assert (
        predictions_df.selectExpr("avg(pow(rating - prediction, 2))").first()[0]
        < 0.95 * baseline_mse
    )
    saved_model = load_model(spark, str(tmp_path))
    assert saved_model.params.has_offsets
    assert saved_model.mean == pytest.approx(
        brute.split(data.ratings, "train").rating.mean()
    )


def test_biased_model_has_no_test_set_leakage(spark, odd, tmp_path):
    modified_ratings = odd.ratings.copy()
    modified_ratings.loc[brute.split(modified_ratings, "test").index, "rating"] = 99.0
    modified_data = write_tables(
        tmp_path, ratings=list(modified_ratings.itertuples(index=False))
    )
    original_df, modified_df = (
        training.learn_biased_model(spark, data.folder) for data in (odd, modified_data)
    )
    assert_same_rows(original_df.drop("rating"), modified_df.drop("rating"))
    assert np.isfinite(original_df.toPandas().prediction).all()


def test_taste_segments_are_compact_and_report_centroid_distances(
    spark, data, tmp_path
):
    assignments = serving.learn_taste_segments(
        spark, data.folder, str(tmp_path)
    ).toPandas()
    assert sorted(assignments.user_id) == sorted(data.users)
    assert assignments.segment.between(0, 15).all()
    points = pd.DataFrame([data.users[user] for user in assignments.user_id])
    assert (
        assignments.segment.groupby([points[c] for c in points]).nunique() == 1
    ).all()

    centroids = points.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(points)), centroids.index.get_indexer(assignments.segment)
    ]
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert (assigned_distances**2).sum() <= 0.4 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    published_df = read_published(spark, str(tmp_path)).select("segment", "centre")
    assert_same_rows(published_df, zip(centroids.index, centroids.to_numpy()))


@pytest.mark.parametrize(("scale", "settled"), [(0.001, 0.98), (1000, 0.98), (1, 1.0)])
def test_taste_segments_converge_at_any_scale(spark, data_root, scale, settled):
    points = scale * np.array(list(DataFolder(data_root / "sf0.01").users.values()))
    users_df = table(spark, "user_factors", enumerate(points.tolist()))
    assignments_df, centroids_df = cluster_users(users_df, 10, settled=settled)
    assigned_distances = assignments_df.orderBy("user_id").toPandas().distance
    distances = np.linalg.norm(
        points[:, None] - np.stack(centroids_df.toPandas().centre), axis=2
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) * (1 + 1e-12)) >= settled


def test_detects_each_attack_type_without_false_positives(spark, tmp_path):
    # Users 100 to 102 are synthetic attackers. The model predicts 3.0 for every user-item pair.
    stars = np.random.default_rng(7).choice([2.5, 3.0, 3.5], (100, 40)).tolist()
    ratings = [(u, i, stars[u][i], 86_400 * i) for u in range(100) for i in range(40)]
    ratings += [(0, 0, 3.0, day * 86_400) for day in (50, 60)]
    ratings += [(100, 9, 3.0, day * 86_400) for day in range(20)]
    ratings += [(101, item, 3.0, 45 + item // 2) for item in range(40)]
    ratings += [(102, item, 0.5, item * 86_400) for item in range(10)]
    data = write_tables(
        tmp_path,
        ratings=ratings,
        user_factors=[(user, [0.3] * 10) for user in range(103)],
        item_factors=[(item, [1.0] * 10) for item in range(40)],
    )
    flagged_df = evaluation.detect_rating_attacks(spark, data.folder)
    expected = [
        (100, True, False, False),
        (101, False, True, False),
        (102, False, False, True),
    ]
    assert_same_rows(
        flagged_df.select("user_id", "repeated", "bursty", "badly_predicted"), expected
    )
    assert flagged_df.where("repeated").first().most_rated_item_id == 9


def test_online_training_updates_only_ids_with_events(spark, odd, any_size):
    rows = backfills.stream_online_training(spark, odd.folder).collect()
    learned_factors = {}
    for side, stored_factors in (("user", odd.users), ("item", odd.items)):
        event_counts = odd.events[f"{side}_id"].value_counts().to_dict()
        side_rows = [row for row in rows if row.side == side]
        assert {row.id: row.n_events for row in side_rows} == dict.fromkeys(
            stored_factors, 0
        ) | event_counts
        assert all(
            row.features == stored_factors[row.id].tolist()
            for row in side_rows
            if not row.n_events
        )
        learned_factors[side] = {row.id: np.array(row.features) for row in side_rows}
    initial_mse = np.mean(brute.squared_errors(odd.events, odd.users, odd.items))
    assert (
        np.mean(brute.squared_errors(odd.events, *learned_factors.values()))
        < initial_mse
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (preparation.approx_distinct_raters, [(None, 0, 0)]),
        (
            evaluation.approx_error_quantiles,
            [(p, 0, None) for p in (25, 50, 75, 90, 95, 99)],
        ),
        (serving.approx_top_items, []),
        (serving.approx_similar_users, []),
        (serving.learn_taste_segments, []),
        (training.learn_nonnegative_factors, []),
        (training.learn_biased_model, []),
        (backfills.stream_online_training, []),
    ],
)
def test_handles_input_with_no_valid_rows(spark, empty, job, expected):
    assert_same_rows(job(spark, empty.folder), expected)
