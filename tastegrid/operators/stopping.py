"""ALS training with stopping criteria. ``params.iterations`` is the maximum iteration count."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastegrid.model import AlsParams, CheckpointFn, Model
from tastegrid.operators.als import Fit, RatingMatrix, Trial, detach, open_matrix
from tastegrid.operators.splits import TEST, TRAIN, VALIDATION, split_number
from tastegrid.sources.storage import create_local_table


class StoppingResult(NamedTuple):
    """The selected model and its learning curve, with one row per completed iteration."""

    model: Model
    curve: DataFrame


def _build_model(matrix: RatingMatrix, fit: Fit, keep: CheckpointFn = detach) -> Model:
    """Build and persist the model for a fit, with the parameters needed to reproduce it."""
    params = replace(fit.trial.params, iterations=fit.iteration)
    return keep(replace(matrix.model(fit), params=params))


def fit_until_converged(
    ratings: DataFrame,
    params: AlsParams,
    ratio: float = 0.98,
    keep: CheckpointFn = detach,
) -> StoppingResult:
    """Train until an iteration's loss exceeds ``ratio`` times the previous loss.

    The learning curve has columns ``(iteration, mse, loss)``. The loss is the sum of squared errors
    plus ``reg`` times the sum of squared L2 norms of all factor vectors. Tracking it requires no
    extra pass over the data. ``keep`` persists the model, by default as a checkpoint.
    """
    if params.implicit or params.weighted_reg or params.has_offsets:
        raise ValueError(
            "the loss is only followed for explicit ratings and the plain penalty"
        )
    curve, previous_loss = [], None
    with open_matrix(ratings, [Trial(params)]) as matrix:
        (fit,) = matrix.start()
        for fit in () if matrix.is_empty() else matrix.iterate(fit):
            totals = matrix.totals(fit)
            loss = totals.loss(params.reg)
            curve.append((fit.iteration, totals.mse, loss))
            if previous_loss is not None and loss > ratio * previous_loss:
                break
            previous_loss = loss
        model = _build_model(matrix, fit, keep)
    schema = "iteration int, mse double, loss double"
    return StoppingResult(
        model, create_local_table(ratings.sparkSession, curve, schema)
    )


def fit_with_early_stopping(ratings: DataFrame, params: AlsParams) -> StoppingResult:
    """Fit on the train split until validation error stops improving, and return the best model.

    The learning curve has columns ``(iteration, train_mse, validation_mse, best)``. If no
    validation rating can be scored, all iterations run and the first is treated as the best.
    """
    curve, best_mse = [], None
    ratings = ratings.filter(split_number() != TEST)
    with open_matrix(ratings, [Trial(params, (TRAIN,))], split_number()) as matrix:
        (best_fit,) = matrix.start()
        for fit in matrix.iterate(best_fit):
            validation_metrics = matrix.errors([fit], [(VALIDATION,)]).first()
            mse = validation_metrics and validation_metrics.mse
            curve.append((fit.iteration, matrix.totals(fit).mse, mse))
            if best_mse is not None and mse >= best_mse:
                break
            if mse is not None or fit.iteration == 1:
                best_fit, best_mse = fit, mse
        model = _build_model(matrix, best_fit)
    rows = [(*point, point[0] == best_fit.iteration) for point in curve]
    schema = "iteration int, train_mse double, validation_mse double, best boolean"
    return StoppingResult(model, create_local_table(ratings.sparkSession, rows, schema))
