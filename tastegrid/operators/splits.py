"""Deterministic splits, folds and subsets of ratings. None of them uses random sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from tastegrid.model import PAIR_KEY
from tastegrid.operators.cleaning import get_latest_ratings
from tastegrid.operators.skew import top_k_per_group

SPLITS = ("train", "validation", "test")
TRAIN, VALIDATION, TEST = range(3)
# Inclusive lower bounds on the timestamp's last digit for the validation and test splits.
SPLIT_BOUNDS = (6, 8)
FOLDS = 5


def time_bucket(buckets: int = 10) -> Column:
    """Return ``ts`` modulo ``buckets``, keeping the sign of ``ts``: -13 gives -3 by default."""
    return (col("ts") % buckets).cast("int")


def with_time_bucket(ratings: DataFrame, buckets: int = 10) -> DataFrame:
    """Add ``bucket``, a pseudo-random label that depends only on the row's timestamp."""
    return ratings.withColumn("bucket", time_bucket(buckets))


def split_number(bounds: tuple[int, int] = SPLIT_BOUNDS) -> Column:
    """Map the time bucket to TRAIN, VALIDATION or TEST. Negative timestamps are always TRAIN."""
    bucket = time_bucket()
    return (
        when(bucket < bounds[0], TRAIN)
        .when(bucket < bounds[1], VALIDATION)
        .otherwise(TEST)
    )


def split_name(number: Column) -> Column:
    """Map a split number to its name."""
    return lit(list(SPLITS))[number].alias("split")


def split_ratings(
    ratings: DataFrame, bounds: tuple[int, int] = SPLIT_BOUNDS
) -> DataFrame:
    """Add ``bucket`` and ``split``: by default about 60% train, 20% validation and 20% test."""
    return with_time_bucket(ratings).withColumn(
        "split", split_name(split_number(bounds))
    )


def fold_index() -> Column:
    """Return the fold index (0 to 4): the last digit of ``abs(ts)``, floor-divided by 2."""
    return floor(F.abs(time_bucket()) / 2).cast("int")


def split_by_recency(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user-item pair and hold out each user's last two.

    The most recent rating goes to test and the second most recent to validation. Users with fewer
    than three items stay entirely in train.
    """
    latest = get_latest_ratings(ratings)
    most_recent = top_k_per_group(latest, ["user_id"], [desc("ts"), "item_id"], 3)
    holdout = most_recent.groupBy("user_id").agg(
        count("*").alias("n"),
        F.max(when(col("place") == 1, col("item_id"))).alias("test"),
        F.max(when(col("place") == 2, col("item_id"))).alias("validation"),
    )
    labels = holdout.filter("n = 3").unpivot(
        "user_id", ["test", "validation"], "split", "item_id"
    )
    return latest.join(labels, PAIR_KEY, "left").fillna({"split": "train"})


def first_tier(ratings: DataFrame, tiers: int = 5) -> Column:
    """Return the lowest tier that contains each row.

    Tier t contains user ids up to ``t / tiers`` of the maximum id. The cutoff is inclusive and
    computed in double precision.
    """
    (max_user_id,) = ratings.agg(coalesce(F.max("user_id"), lit(0))).first()
    user_id = col("user_id").cast("double")
    return coalesce(
        *(when(user_id <= max_user_id * (t / tiers), t) for t in range(1, tiers + 1))
    )


def user_prefix_subsets(ratings: DataFrame, tiers: int = 5) -> DataFrame:
    """Build nested subsets for scaling tests, repeating each rating for each ``tier`` it is in."""
    user_tiers = sequence(first_tier(ratings, tiers), lit(tiers))
    return ratings.select(explode(user_tiers).alias("tier"), "*")
