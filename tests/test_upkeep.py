"""Tests for model auditing, rank reduction and user data erasure."""

import numpy as np
import pytest

from tastegrid import AlsParams, Model
from tastegrid.operators import reduction
from tastegrid.operators.audit import audit_factors
from tastegrid.plans import upkeep
from tastegrid.sources.models import load_model
from tastegrid.sources.storage import Folder
from tastegrid.sources.tables import TableReader
from tastegrid.sources.versions import VersionStore
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.data import NAN, write_tables
from tests.support.session import table


def make_model(spark, users, items) -> Model:
    factors = {
        "user_factors": np.array(users, float),
        "item_factors": np.array(items, float),
    }
    factor_dfs = (
        table(spark, name, enumerate(rows.tolist())) for name, rows in factors.items()
    )
    return Model(*factor_dfs, AlsParams(rank=len(users[0])))


def all_predictions(model: Model) -> np.ndarray:
    users, items = (sorted(model.factors(side).collect()) for side in ("user", "item"))
    return (
        np.array([row.features for row in users])
        @ np.array([row.features for row in items]).T
    )


def test_audit_assigns_first_matching_status(spark, any_size):
    vectors = [
        None,
        [NAN],
        [1.0, None],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, -0.0],
        [1.0, 0.0],
    ]
    users_df = table(spark, "user_factors", enumerate([*vectors, [0.0, 1.0]]))
    items_df = table(spark, "item_factors", [(5, [1.0, 0.0])])
    ratings_df = table(
        spark, "ratings", [(6, 5, 3.0, 1), (6, 5, 3.0, 1), (9, 6, 3.0, 1)]
    )
    expected = [
        ("user", 0, 0, "null_vector", None),
        ("user", 1, 0, "wrong_length", None),
        ("user", 2, 0, "not_finite", None),
        ("user", 3, 0, "all_zero", None),
        ("user", 4, 0, "all_zero", None),
        ("user", 5, 0, "duplicate", 5),
        ("user", 6, 2, "duplicate", 5),
        ("user", 7, 0, "ok", None),
        ("user", 9, 1, "missing", None),
        ("item", 5, 2, "ok", None),
        ("item", 6, 1, "missing", None),
    ]
    assert_same_rows(audit_factors(users_df, items_df, ratings_df, 2), expected)


def test_truncated_model_matches_truncated_svd_at_every_rank(spark, odd, tmp_path):
    upkeep.reduce_model_rank(spark, odd.folder, str(tmp_path))
    saved_model = load_model(spark, str(tmp_path))
    u, singular_values, vt = np.linalg.svd(
        all_predictions(TableReader(spark, odd.folder).model())
    )
    for rank in range(1, 11):
        expected = u[:, :rank] * singular_values[:rank] @ vt[:rank]
        assert all_predictions(reduction.truncate(saved_model, rank)) == pytest.approx(
            expected, abs=1e-10
        )
    with pytest.raises(ValueError, match="from 1 to 10"):
        reduction.truncate(saved_model, 11)


@pytest.mark.parametrize(
    ("users", "items", "kept_shares"),
    [
        ([[3, 0], [0, 4]], [[1, 0], [0, 1]], [0.64, 1.0]),
        ([[1, 2, 3]], [[1, 0, 2], [0, 1, 5]], [1.0, 1.0, 1.0]),
        ([[0.1, 0.1], [0.7, 0.7]], [[0.3, -0.3], [-0.9, 0.9]], [None, None]),
        ([[0, 0]], [[1, 2]], [None, None]),
        ([[1e200, 0]], [[1, 2]], [1.0, 1.0]),
    ],
    ids=["diagonal", "one_user", "orthogonal_sides", "zeros", "squares_overflow"],
)
def test_kept_shares_match_hand_computed_values(spark, users, items, kept_shares):
    model = make_model(spark, users, items)
    ordered = reduction.order_components(model)
    assert ordered.kept_shares == pytest.approx(kept_shares)
    assert all_predictions(ordered.model) == pytest.approx(all_predictions(model))


def test_outlier_vector_does_not_reduce_precision_of_other_predictions(spark):
    users, items = np.random.default_rng(1).normal(size=(2, 30, 10))
    users[0] *= 1e7
    ordered = reduction.order_components(make_model(spark, users, items))
    assert all_predictions(ordered.model)[1:] == pytest.approx(
        users[1:] @ items.T, abs=1e-7
    )


def test_order_components_is_independent_of_partitioning(spark, monkeypatch):
    model = make_model(spark, *np.random.default_rng(2).normal(size=(2, 60, 4)))
    expected = reduction.order_components(model).model.as_table()
    monkeypatch.setattr(reduction, "_FAN_IN", 2)
    repartitioned = Model(
        model.user_factors.repartition(7), model.item_factors.coalesce(1), model.params
    )
    assert_same_rows(
        reduction.order_components(repartitioned).model.as_table(), expected
    )


def assert_erased(version, data, erased_user_ids):
    for table_name in upkeep.PERSONAL_DATA_TABLES:
        remaining_rows = [
            row
            for row in data.rows(table_name)
            if row["user_id"] not in erased_user_ids
        ]
        assert 0 < len(remaining_rows) < len(data.rows(table_name))
        assert_same_rows(version.read(table_name), remaining_rows)


def test_erasure_recovers_from_interruption_and_is_idempotent(
    spark, odd, tmp_path, any_size
):
    def interrupt(*_args):
        raise InterruptedError

    output_dir = str(tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_in", interrupt)
        upkeep.erase_users(spark, odd.folder, output_dir)
    assert VersionStore(spark, output_dir).last_number() == 0
    upkeep.erase_users(spark, odd.folder, output_dir)
    assert (
        upkeep.erase_users(spark, odd.folder, output_dir)
        .filter("outcome <> 'kept'")
        .isEmpty()
    )

    version = VersionStore(spark, output_dir).get()
    assert version.number == 1
    assert_erased(
        version, odd, {row["user_id"] for row in odd.rows("target_users")} - {None}
    )
    expected_factors = [
        (row[0], row[4]) for row in brute.erase_users(odd) if row[3] != "removed"
    ]
    assert_same_rows(version.read("item_factors"), expected_factors)


def test_successive_erasures_are_cumulative(spark, tmp_path_factory):
    unit_vector = [1.0] + [0.0] * 9
    output_dir = str(tmp_path_factory.mktemp("erased"))
    ratings = [
        (1, 7, 5.0, 1),
        (2, 7, 1.01, 1),
        (1, 8, NAN, 1),
        (1, 9, 3.0, 1),
        (3, 7, 2.0, 1),
    ]

    def erase_user(user_id: int):
        data = write_tables(
            tmp_path_factory.mktemp("tables"),
            target_users=[(user_id,)],
            ratings=ratings,
            user_factors=[(1, unit_vector), (2, unit_vector), (3, None)],
            item_factors=[(7, unit_vector), (8, [NAN])],
        )
        return upkeep.erase_users(spark, data.folder, output_dir)

    unchanged_row = 8, 0, 0, "kept", [NAN]
    assert_same_rows(
        erase_user(1),
        [(7, 1, 1, "solved", unit_vector), unchanged_row, (9, 1, 0, "removed", None)],
    )
    assert_same_rows(erase_user(2), [(7, 1, 0, "removed", None), unchanged_row])
    version = VersionStore(spark, output_dir).get()
    assert_same_rows(version.read("ratings"), [(3, 7, 2.0, 1)])
    assert_same_rows(version.read("item_factors"), [(8, [NAN])])
