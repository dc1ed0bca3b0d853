"""Detect accounts that may be manipulating the model (shilling attacks)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
    try_divide,
)

from tastegrid.model import PAIR_KEY
from tastegrid.operators.metrics import error
from tastegrid.operators.skew import repartition_by_keys
from tastegrid.sources.storage import cut_lineage, scratch_space


@dataclass(frozen=True)
class AttackThresholds:
    """Thresholds for flagging an account as suspicious.

    Attributes:
        repeats: Flag at this many ratings of one item, since each of them counts in training.
        burst: Flag at this many ratings within ``burst_seconds``, an implausible rate for a human.
        burst_seconds: The length of the sliding window, which slides by half its length.
        misfit: Flag a mean squared error above this multiple of the average per-account MSE.
        min_scored: The minimum number of scored ratings needed to evaluate an account's error.
    """

    repeats: int = 5
    burst: int = 30
    burst_seconds: int = 60
    misfit: float = 5.0
    min_scored: int = 5


def find_suspicious_accounts(
    scored: DataFrame, thresholds: AttackThresholds = AttackThresholds()
) -> DataFrame:
    """Return flagged users and their statistics, given ratings with a nullable ``prediction``.

    ``most_rated_item_id`` is the likely target of an account with repeated ratings. The baseline
    MSE weights all accounts equally, so an account cannot skew it through rating volume.
    """
    with scratch_space() as materialize:
        ratings = repartition_by_keys(
            materialize(scored.select(*PAIR_KEY, "rating", "ts", "prediction")),
            "user_id",
        )
        user_stats = cut_lineage(
            _aggregate_user_stats(ratings).join(
                _compute_max_bursts(ratings, thresholds.burst_seconds), "user_id"
            )
        )
    has_enough_scored = col("n_scored") >= thresholds.min_scored
    (baseline_mse,) = user_stats.filter(has_enough_scored).agg(avg("mse")).first()
    has_high_error = has_enough_scored & (
        col("mse") > thresholds.misfit * lit(baseline_mse)
    )
    flags = {
        "repeated": col("max_repeats") >= thresholds.repeats,
        "bursty": col("max_burst") >= thresholds.burst,
        "badly_predicted": coalesce(has_high_error, lit(False)),
    }
    return user_stats.withColumns(flags).filter(" OR ".join(flags))


def _aggregate_user_stats(scored: DataFrame) -> DataFrame:
    pair_stats = scored.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"),
        count("prediction").alias("n_scored"),
        F.sum(error() * error()).alias("squared_error"),
    )
    return pair_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.max("n").alias("max_repeats"),
        F.min(struct(-col("n"), "item_id"))["item_id"].alias("most_rated_item_id"),
        F.sum("n_scored").alias("n_scored"),
        try_divide(F.sum("squared_error"), F.sum("n_scored")).alias("mse"),
    )


def _compute_max_bursts(ratings: DataFrame, window_seconds: int) -> DataFrame:
    bucket = floor(col("ts") / (window_seconds / 2))
    windows = ratings.select(
        "user_id", explode(array(bucket - 1, bucket)).alias("window")
    )
    counts = windows.groupBy("user_id", "window").count()
    return counts.groupBy("user_id").agg(F.max("count").alias("max_burst"))
