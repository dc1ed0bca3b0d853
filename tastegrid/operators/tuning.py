"""Model selection. All fits in a comparison share one data layout and each pass over the data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, coalesce, col, lit, sqrt

from tastegrid.model import AlsParams, CheckpointFn, Model
from tastegrid.operators.als import Fit, RatingMatrix, Trial, detach, open_matrix
from tastegrid.operators.splits import (
    FOLDS,
    TEST,
    TRAIN,
    VALIDATION,
    first_tier,
    fold_index,
    split_name,
    split_number,
)
from tastegrid.sources.storage import cut_lineage, create_local_table

_GRID_SCHEMA = "grid_index int, rank int, reg double, iterations int"


def parameter_grid(
    ranks: Sequence[int] = (8, 10),
    regs: Sequence[float] = (0.1, 0.01),
    iterations: Sequence[int] = (7, 10),
    base: AlsParams = AlsParams(),
) -> list[AlsParams]:
    """Return all hyperparameter combinations, with iterations varying fastest and rank slowest."""
    points = product(ranks, regs, iterations)
    return [
        replace(base, rank=rank, reg=reg, iterations=n_iter)
        for rank, reg, n_iter in points
    ]


@contextmanager
def _fit_grid_on_train(
    ratings: DataFrame, grid: Sequence[AlsParams]
) -> Iterator[tuple[RatingMatrix, list[Fit]]]:
    trials = [Trial(params, (TRAIN,)) for params in grid]
    with open_matrix(ratings, trials, split_number()) as matrix:
        yield matrix, matrix.finish(matrix.start())


def holdout_errors(ratings: DataFrame, grid: Sequence[AlsParams]) -> DataFrame:
    """Fit each grid point on the train split and return its error metrics per split.

    The result has columns ``(grid_index, split, n_ratings, n_scored, mse, rmse)``. A rating is
    scored only if both its user and its item appear in the train split. Empty splits are omitted.
    """
    with _fit_grid_on_train(ratings, grid) as (matrix, fits):
        errors = cut_lineage(matrix.errors(fits))
    return errors.select(
        col("fit").alias("grid_index"),
        split_name(col("part")),
        "n_ratings",
        "n_scored",
        "mse",
        sqrt("mse").alias("rmse"),
    )


def _build_grid_results(
    grid: Sequence[AlsParams], errors: DataFrame, split: int
) -> DataFrame:
    rows = [(index, p.rank, float(p.reg), p.iterations) for index, p in enumerate(grid)]
    grid_df = create_local_table(errors.sparkSession, rows, _GRID_SCHEMA)
    scores = errors.filter(col("part") == split).selectExpr(
        "fit AS grid_index", "n_scored", "mse"
    )
    return grid_df.join(scores, "grid_index", "left").fillna({"n_scored": 0})


def grid_search(ratings: DataFrame, grid: Sequence[AlsParams]) -> DataFrame:
    """Return each grid point's validation ``n_scored`` and ``mse``. The test split is excluded."""
    with _fit_grid_on_train(ratings.filter(split_number() != TEST), grid) as (
        matrix,
        fits,
    ):
        errors = cut_lineage(matrix.errors(fits, [(VALIDATION,)] * len(fits)))
    return _build_grid_results(grid, errors, VALIDATION)


def best_params(grid_results: DataFrame) -> DataFrame:
    """Return the row with the lowest ``mse``, breaking ties (nulls included) by grid order."""
    return grid_results.orderBy(asc_nulls_last("mse"), "grid_index").limit(1)


class SelectionResult(NamedTuple):
    """The best model from a grid search, and a one-row report of its validation and test error."""

    model: Model
    report: DataFrame


def select_best_fit(
    ratings: DataFrame, grid: Sequence[AlsParams], keep: CheckpointFn = detach
) -> SelectionResult:
    """Select the grid point with the lowest validation error, without refitting it.

    ``keep`` persists the selected model, by default as a checkpoint.
    """
    with _fit_grid_on_train(ratings, grid) as (matrix, fits):
        errors = cut_lineage(matrix.errors(fits, [(VALIDATION, TEST)] * len(fits)))
        best = best_params(_build_grid_results(grid, errors, VALIDATION)).first()
        model = keep(matrix.model(fits[best.grid_index]))
    best_df = _build_grid_results(grid, errors, TEST).filter(
        col("grid_index") == best.grid_index
    )
    scores = {"validation_mse": lit(best.mse).cast("double"), "test_mse": col("mse")}
    return SelectionResult(model, best_df.withColumns(scores).drop("n_scored", "mse"))


def fit_with_biases(
    ratings: DataFrame,
    regs: Sequence[float] = (8.0, 12.0, 18.0),
    base: AlsParams = AlsParams(rank=8, offset_reg=3.0),
    keep: CheckpointFn = detach,
) -> Model:
    """Fit latent factors and bias terms on ratings centered on the train split's mean.

    The value in ``regs`` with the lowest validation error is selected. ``keep`` persists the model,
    by default as a checkpoint.
    """
    ratings = ratings.filter(split_number() != TEST)
    train = ratings.filter(split_number() == TRAIN)
    (mean,) = train.agg(coalesce(avg("rating"), lit(0.0))).first()
    centered = ratings.withColumn("rating", col("rating") - mean)
    grid = [replace(base, reg=reg) for reg in regs]
    return select_best_fit(
        centered, grid, lambda model: keep(replace(model, mean=mean))
    ).model


def cross_validate(ratings: DataFrame, params: AlsParams = AlsParams()) -> DataFrame:
    """Run k-fold cross-validation and return ``(fold, n_train, n_held_out, n_scored, mse)``."""
    folds = range(FOLDS)
    trials = [
        Trial(params, tuple(other for other in folds if other != fold))
        for fold in folds
    ]
    with open_matrix(ratings, trials, fold_index()) as matrix:
        fits = matrix.finish(matrix.start())
        sizes = [(fold, matrix.totals(fit).n_ratings) for fold, fit in zip(folds, fits)]
        errors = cut_lineage(matrix.errors(fits, [(fold,) for fold in folds]))
    held_out = errors.selectExpr(
        "fit AS fold", "n_ratings AS n_held_out", "n_scored", "mse"
    )
    train_sizes = create_local_table(
        ratings.sparkSession, sizes, "fold int, n_train long"
    )
    return train_sizes.join(held_out, "fold", "left").fillna(
        0, ["n_held_out", "n_scored"]
    )


def subset_errors(
    ratings: DataFrame, params: AlsParams = AlsParams(), tiers: int = 5
) -> DataFrame:
    """Fit each non-empty nested subset and return ``(tier, n_ratings, n_users, n_items, mse)``.

    ``mse`` is the training error, with each rating weighted by how often its user-item pair occurs.
    """
    tier_ids = range(1, tiers + 1)
    trials = [Trial(params, tuple(range(1, tier + 1))) for tier in tier_ids]
    with open_matrix(ratings, trials, first_tier(ratings, tiers)) as matrix:
        fits = matrix.finish(matrix.start())
        sizes = [(tier, *matrix.totals(fit)[:3]) for tier, fit in zip(tier_ids, fits)]
        errors = cut_lineage(matrix.errors(fits, [trial.parts for trial in trials]))
    mse = (F.sum("pair_squared_error") / F.sum("n_pairs")).alias("mse")
    mse_by_tier = errors.groupBy((col("fit") + 1).alias("tier")).agg(mse)
    schema = "tier int, n_ratings long, n_users long, n_items long"
    return create_local_table(ratings.sparkSession, sizes, schema).join(
        mse_by_tier, "tier"
    )
