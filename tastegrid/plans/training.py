"""Jobs that fit models on the rating history.

Unless overridden by a job or its ``params``, training uses rank 10, lambda 0.01 and 10 iterations.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastegrid.model import AlsParams
from tastegrid.operators import als, lifecycle, stopping, tuning
from tastegrid.operators.scoring import predict
from tastegrid.operators.splits import TEST, split_number
from tastegrid.plans.common import resolve_output_folder
from tastegrid.sources.models import (
    ModelRegistry,
    load_model,
    load_model_from_version,
    save_model,
    make_model_saver,
)
from tastegrid.sources.tables import TableReader


def fit_and_evaluate(
    spark: SparkSession, data_dir: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Train on the full history and report the training error in one row."""
    return als.fit_and_evaluate(TableReader(spark, data_dir).ratings(), params)


def fit_and_save_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train on the full history, save the model, and return the reloaded factors."""
    output = resolve_output_folder(spark, output)
    save_model(als.fit_als(TableReader(spark, data_dir).ratings(), params), output)
    return load_model(spark, output).as_table()


def resume_fit_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
    stop_after: int = 4,
) -> DataFrame:
    """Stop training partway, resume from the checkpoint alone, and return the progress log.

    Checkpoints are saved under ``<output>/progress`` and the final model as ``<output>/model``.
    """
    ratings = TableReader(spark, data_dir).ratings()
    output = resolve_output_folder(spark, output)
    lifecycle.fit_with_checkpoints(ratings, f"{output}/progress", params, stop_after)
    progress_log = lifecycle.fit_with_checkpoints(ratings, f"{output}/progress", params)
    save_model(load_model(spark, f"{output}/progress"), f"{output}/model")
    return progress_log


def fit_until_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train until loss improves by under 2% (max 30 iterations), save, and return the curve."""
    ratings = TableReader(spark, data_dir).ratings()
    model_saver = make_model_saver(resolve_output_folder(spark, output))
    return stopping.fit_until_converged(
        ratings, AlsParams(iterations=30), keep=model_saver
    ).curve


def fit_with_early_stopping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with lambda 0.1 and early stopping, save the best model, and return the error curve."""
    ratings = TableReader(spark, data_dir).ratings()
    model, curve = stopping.fit_with_early_stopping(ratings, AlsParams(reg=0.1))
    save_model(model, resolve_output_folder(spark, output))
    return curve


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error for ranks 8 and 10, lambdas 0.1 and 0.01, and 7 and 10 iterations."""
    return tuning.grid_search(
        TableReader(spark, data_dir).ratings(), tuning.parameter_grid()
    )


def select_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the grid search model with the lowest validation error, and report its test error."""
    ratings = TableReader(spark, data_dir).ratings()
    model_saver = make_model_saver(resolve_output_folder(spark, output))
    return tuning.select_best_fit(ratings, tuning.parameter_grid(), model_saver).report


def cross_validate(
    spark: SparkSession, data_dir: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Estimate the generalization error with five-fold cross-validation."""
    return tuning.cross_validate(TableReader(spark, data_dir).ratings(), params)


def fit_weighted_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-split errors of plain and rating-count-weighted regularization at lambda 0.1."""
    base_params = AlsParams(reg=0.1)
    grid = [base_params, replace(base_params, weighted_reg=True)]
    errors = tuning.holdout_errors(TableReader(spark, data_dir).ratings(), grid)
    penalty = lit(["plain", "weighted"])[col("grid_index")].alias("penalty")
    return errors.select(penalty, "split", "n_scored", "mse")


def fit_implicit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit implicit-feedback ALS with confidence 10 to predict whether a user rates an item."""
    params = AlsParams(confidence=10.0)
    return als.fit_als(
        TableReader(spark, data_dir).ratings(), params, allow_empty=True
    ).as_table()


def learn_nonnegative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nonnegative factors, whose components can be interpreted as additive preferences."""
    params = AlsParams(reg=0.03, weighted_reg=True, nonnegative=True)
    return als.fit_als(
        TableReader(spark, data_dir).ratings(), params, allow_empty=True
    ).as_table()


def learn_biased_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model with user and item biases, and use it to predict every test rating."""
    ratings = TableReader(spark, data_dir).ratings()
    model = tuning.fit_with_biases(
        ratings, keep=make_model_saver(resolve_output_folder(spark, output))
    )
    return predict(model, ratings.filter(split_number() == TEST), cold_start="neutral")


def warm_start_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start from the stored model, run three iterations on history plus feed, and save it."""
    tables = TableReader(spark, data_dir)
    model = lifecycle.warm_start(
        tables.model(), tables.ratings().union(tables.new_ratings())
    )
    return load_model_from_version(
        save_model(model, resolve_output_folder(spark, output))
    ).as_table()


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Retrain on the history, and promote the new model only if it has a lower error on the feed.

    ``output`` is a model registry. If it is empty, the stored model is promoted first.
    """
    tables = TableReader(spark, data_dir)
    registry = ModelRegistry(spark, resolve_output_folder(spark, output))
    if registry.current_number() is None:
        registry.promote(registry.add(tables.model()))
    challenger = als.fit_als(tables.ratings(), params, allow_empty=True)
    return lifecycle.promote_if_better(registry, challenger, tables.new_ratings())
