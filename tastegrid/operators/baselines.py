"""Mean and bias baseline predictors for benchmarking factor models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tastegrid.operators.skew import lookup
from tastegrid.sources.storage import cut_lineage

BASELINES = ("mean", "item", "item_user")


def baseline_errors(ratings: DataFrame, damping: float = 10) -> DataFrame:
    """Return ``(baseline, split, n_ratings, mse)`` for ratings with a ``split`` column.

    Baselines are fitted on the "train" split: "mean" predicts the global mean, "item" adds the
    item bias and "item_user" also adds the user bias. A bias is the sum of the residuals divided
    by ``(rating count + damping)``, or 0 for unseen ids.
    """
    is_train = col("split") == "train"
    (mean,) = ratings.filter(is_train).agg(avg("rating")).first()
    residuals = ratings.withColumn("mean", col("rating") - lit(mean)).dropna(
        subset="mean"
    )
    for key, input_col, output_col in zip(
        ("item_id", "user_id"), BASELINES, BASELINES[1:]
    ):
        bias = (F.sum(input_col) / (count("*") + damping)).alias("offset")
        biases = cut_lineage(residuals.filter(is_train).groupBy(key).agg(bias))
        residual = col(input_col) - coalesce("offset", lit(0.0))
        residuals = (
            lookup(residuals, biases, key)
            .withColumn(output_col, residual)
            .drop("offset")
        )
    per_split = residuals.groupBy("split").agg(
        count("*").alias("n_ratings"),
        *(avg(col(name) ** 2).alias(name) for name in BASELINES),
    )
    report = per_split.unpivot(
        ["split", "n_ratings"], list(BASELINES), "baseline", "mse"
    )
    return report.select("baseline", "split", "n_ratings", "mse")
