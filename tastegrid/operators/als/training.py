"""Train a single ALS model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from tastegrid.model import PAIR_KEY, SIDES, AlsParams, Model, id_column
from tastegrid.operators.als.blocked import BlockedMatrix, collect_item_stats_if_small
from tastegrid.operators.als.joined import JoinedMatrix
from tastegrid.operators.als.matrix import RatingMatrix, Trial
from tastegrid.operators.factors import init_factors, merge_factors
from tastegrid.sources.storage import cut_lineage


def open_matrix(
    ratings: DataFrame,
    trials: Sequence[Trial],
    part: Column | None = None,
    partitions: int | None = None,
) -> RatingMatrix:
    """Build a rating matrix for the given trials, choosing the layout by the number of items.

    Args:
        ratings: Valid rows with ``user_id``, ``item_id`` and ``rating``. Duplicates all count.
        trials: The training configurations to fit.
        part: A small integer label per rating that trials filter on. Defaults to 0.
        partitions: The number of tasks per pass. Derived from the data size by default.
    """
    part = lit(0) if part is None else part
    ratings = ratings.select(
        *(col(key).cast("long") for key in PAIR_KEY),
        col("rating").cast("double"),
        part.cast("int").alias("part"),
    )
    # The blocked layout gets user vectors by solving for them, so it needs at least one iteration.
    if all(trial.params.iterations > 0 for trial in trials):
        item_stats = collect_item_stats_if_small(ratings, trials)
        if item_stats is not None:
            return BlockedMatrix(ratings, trials, item_stats, partitions)
    return JoinedMatrix(ratings, trials, partitions)


def fit_als(
    ratings: DataFrame,
    params: AlsParams = AlsParams(),
    *,
    start: DataFrame | None = None,
    dense: bool = False,
    allow_empty: bool = False,
    partitions: int | None = None,
) -> Model:
    """Fit factors for every user and item in the ratings and return a checkpointed model.

    Args:
        ratings: Valid ratings. Duplicates all count.
        params: The ALS hyperparameters, including the objective and iteration count.
        start: Item factors to warm-start from. Missing items get hash-based initial values.
        dense: Also assign initial vectors to unrated ids between 0 and the maximum id, for
            consumers that use ids as array indexes.
        allow_empty: Return an empty model instead of raising ValueError if there are no ratings.
        partitions: The number of tasks per pass.
    """
    with open_matrix(ratings, [Trial(params)], partitions=partitions) as matrix:
        if dense or not allow_empty:
            matrix.require_ratings()
        (fit,) = matrix.finish(matrix.start(start))
        model = detach(matrix.model(fit))
    return (
        Model(*(_fill_missing_factors(model, side) for side in SIDES), params)
        if dense
        else model
    )


def detach(model: Model) -> Model:
    """Checkpoint a model so that it no longer depends on the matrix it was fitted on."""
    return replace(
        model,
        user_factors=cut_lineage(model.user_factors),
        item_factors=cut_lineage(model.item_factors),
    )


def _fill_missing_factors(model: Model, side: str) -> DataFrame:
    key, fitted = id_column(side), model.factors(side)
    min_id, max_id = fitted.agg(F.min(key), F.max(key)).first()
    if min_id < 0:
        raise ValueError(f"{key} {min_id} is negative and cannot index an array")
    all_ids = fitted.sparkSession.range(max_id + 1).toDF(key)
    return merge_factors(init_factors(all_ids, side, model.params), fitted, side).drop(
        "updated"
    )


def fit_and_evaluate(
    ratings: DataFrame,
    params: AlsParams = AlsParams(),
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Fit a model on all ratings and return its training error as a single row.

    ``mse`` and ``rmse`` are computed over the ``n_pairs`` rows of a join between ratings and their
    predictions, where a pair rated m times produces m * m rows. Weights stand in for those rows,
    so the join is never executed. ``mse_per_row`` weights each of the ``n_ratings`` equally.
    """
    with open_matrix(ratings, [Trial(params)], partitions=partitions) as matrix:
        matrix.require_ratings()
        errors = matrix.errors(matrix.finish(matrix.start()))
        mse = col("pair_squared_error") / col("n_pairs")
        report = errors.select(
            "n_ratings",
            "n_pairs",
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            errors["mse"].alias("mse_per_row"),
        )
        return cut_lineage(report)
