"""One half-step of alternating least squares: aggregate and solve one side's normal equations.

The solver receives a single row per id and is vectorized over Arrow batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastegrid.functions.batches import Batches, to_list_array, to_matrix
from tastegrid.functions.ridge import RidgeSolver, explained, packed_gram_size
from tastegrid.model import AlsParams, id_column
from tastegrid.operators.equations import build_normal_equations
from tastegrid.operators.skew import lookup
from tastegrid.sources.storage import cut_lineage


def build_ridge_solver(params: AlsParams, side: str) -> RidgeSolver:
    """Build a solver with the regularization and constraints that ``params`` set for one side."""
    penalty = (params.reg,) * params.rank
    pinned_index = None
    if params.has_offsets:
        penalty += (params.offset_reg,) * 2
        pinned_index = params.rank + 1 if side == "user" else params.rank
    return RidgeSolver(penalty, params.weighted_reg, params.nonnegative, pinned_index)


def solve(
    equations: DataFrame,
    solver: RidgeSolver,
    shared_gram: np.ndarray | float = 0.0,
    keep_sums: bool = False,
) -> DataFrame:
    """Solve each row's normal equations and add the solution as ``features``.

    ``gram`` and ``rhs`` are dropped unless ``keep_sums`` is set. The added ``explained`` column is
    the reduction in the sum of squared errors. ``shared_gram`` is added to every row's Gram matrix
    before solving. Error messages identify a row by its first column.
    """
    width = len(solver.penalty)
    drop_cols = [] if keep_sums else ["gram", "rhs"]
    passthrough_schema = equations.drop(*drop_cols).schema

    def solve_batches(batches: Batches) -> Batches:
        for batch in batches:
            gram = to_matrix(batch["gram"], packed_gram_size(width)) + shared_gram
            rhs = to_matrix(batch["rhs"], width)
            vectors = solver.solve(batch["n"].to_numpy(), gram, rhs, batch.column(0))
            yield (
                batch.drop_columns(drop_cols)
                .append_column("features", to_list_array(vectors))
                .append_column("explained", pa.array(explained(gram, rhs, vectors)))
            )

    schema = f"{passthrough_schema.toDDL()}, features array<double>, explained double"
    return equations.mapInArrow(solve_batches, schema)


def update_factors(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Solve the factors of every rated id of ``side``, returning ``(id, n_ratings, features)``."""
    if params.implicit:
        raise ValueError(
            "a single half-step fits stars; use fit_als for implicit feedback"
        )
    solved = solve(
        build_normal_equations(ratings, fixed_factors, side, params.width),
        build_ridge_solver(params, side),
    )
    return solved.select(id_column(side), col("n").alias("n_ratings"), "features")


def update_user_factors(
    ratings: DataFrame, item_factors: DataFrame, params: AlsParams = AlsParams()
) -> DataFrame:
    """Solve the user factors with the item factors held fixed."""
    return update_factors(ratings, item_factors, "user", params)


def update_item_factors(
    ratings: DataFrame, user_factors: DataFrame, params: AlsParams = AlsParams()
) -> DataFrame:
    """Solve the item factors with the user factors held fixed."""
    return update_factors(ratings, user_factors, "item", params)


def refresh_users(
    history: DataFrame,
    new_ratings: DataFrame,
    item_factors: DataFrame,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Recompute factors for users with a new rating of a known item, using all their ratings."""
    known_item_ratings = lookup(
        new_ratings, item_factors.select("item_id"), "item_id", "left_semi"
    )
    affected_users = cut_lineage(known_item_ratings.select("user_id").distinct())
    affected_history = lookup(history, affected_users, "user_id", "left_semi")
    return update_user_factors(
        affected_history.unionByName(new_ratings), item_factors, params
    )
