"""Prediction error metrics. Every function expects ratings with a nullable ``prediction``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)


def error() -> Column:
    """Return the residual: the rating minus its prediction."""
    return col("rating") - col("prediction")


def error_columns(*names: str) -> list[Column]:
    """Return aggregates by name: n_ratings, n_scored, mean_rating, mean_error, mse, rmse or mae."""
    mse = avg(error() * error())
    aggregates = {
        "n_ratings": count("*"),
        "n_scored": count("prediction"),
        "mean_rating": avg("rating"),
        "mean_error": avg(error()),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error())),
    }
    return [aggregates[name].alias(name) for name in names]


def mean_squared_error(scored: DataFrame) -> DataFrame:
    """Return one row ``(n, mse, rmse)`` over the scored rows, weighted by ``copies`` if present."""
    weight = col("copies") if "copies" in scored.columns else lit(1)
    n = F.sum(when(error().isNotNull(), weight))
    mse = F.sum(weight * error() * error()) / n
    return scored.agg(coalesce(n, lit(0)), mse, sqrt(mse)).toDF("n", "mse", "rmse")


def error_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the prediction coverage, MSE, RMSE and MAE."""
    return scored.agg(*error_columns("n_ratings", "n_scored", "mse", "rmse", "mae"))


def error_by_item(scored: DataFrame) -> DataFrame:
    """Compute error metrics per item. A positive ``mean_error`` means the model underpredicts."""
    columns = error_columns("n_ratings", "mean_rating", "n_scored", "mean_error", "mse")
    return scored.groupBy("item_id").agg(*columns)


def error_by_user_activity(scored: DataFrame) -> DataFrame:
    """Compute error metrics per ``band``: a user's rating count rounded down to a power of two.

    ``mse`` weights every rating equally, while ``mean_user_mse`` weights every user equally.
    """
    user_errors = scored.groupBy("user_id").agg(
        *error_columns("n_ratings", "n_scored", "mse")
    )
    band = expr("shiftleft(1L, length(bin(n_ratings)) - 1)").alias("band")
    return user_errors.groupBy(band).agg(
        count("*").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("n_scored").alias("n_scored"),
        expr("try_divide(sum(mse * n_scored), sum(n_scored))").alias("mse"),
        avg("mse").alias("mean_user_mse"),
    )


def calibration(scored: DataFrame, max_rating: int = 5) -> DataFrame:
    """Compare actual and predicted ratings, binned by prediction to the nearest half star.

    Predictions outside the rating scale are clamped into the first and last bins.
    """
    clamped = least(greatest(2 * col("prediction"), lit(0)), lit(2 * max_rating + 1))
    half_stars = floor(clamped + 0.5).cast("int").alias("half_stars")
    n_ratings, *other_aggs = error_columns("n_ratings", "mean_rating", "mse")
    bins = scored.filter(col("prediction").isNotNull()).groupBy(half_stars)
    return bins.agg(n_ratings, avg("prediction").alias("mean_prediction"), *other_aggs)


def error_quantiles(
    scored: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Approximate absolute error percentiles, with a rank error up to ``n_scored / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = scored.agg(
        *error_columns("n_scored"),
        percentile_approx(F.abs(error()), probabilities, accuracy).alias("values"),
    )
    exploded = summary.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percentile")
    )
    return exploded.select(
        "percentile", "n_scored", get("values", "index").alias("abs_error")
    )
