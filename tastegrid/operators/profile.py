"""Data profiling for a rating matrix: shape, duplicates, cardinality and cold-start counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_add,
    try_divide,
    when,
)

from tastegrid.model import PAIR_KEY, RATING_COLUMNS
from tastegrid.operators.cleaning import is_valid_rating, filter_valid_ratings
from tastegrid.operators.skew import repartition_by_keys, lookup
from tastegrid.operators.splits import SPLITS, split_number
from tastegrid.sources.storage import cut_lineage


def _id_bound_columns() -> list[Column]:
    max_user = F.max("user_id")
    max_item = F.max("item_id")
    return [
        max_user.alias("max_user"),
        max_item.alias("max_item"),
        try_add(max_user, lit(1)).alias("user_slots"),
        try_add(max_item, lit(1)).alias("item_slots"),
    ]


def id_bounds(ratings: DataFrame) -> DataFrame:
    """Return the maximum ids and the array sizes needed to index by id; null for empty input."""
    return ratings.agg(*_id_bound_columns())


def matrix_shape(rows: DataFrame) -> DataFrame:
    """Profile uncleaned rows: valid and skipped counts, id bounds and matrix density."""
    cells = (
        repartition_by_keys(filter_valid_ratings(rows).select(*PAIR_KEY), "user_id")
        .groupBy(*PAIR_KEY)
        .count()
    )
    shape = cells.agg(
        coalesce(F.sum("count"), lit(0)).alias("n_ratings"),
        *_id_bound_columns(),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        count("user_id").alias("n_cells"),
    )
    matrix_size = col("n_users").cast("double") * col("n_items")
    n_skipped = rows.agg(count_if(~is_valid_rating())).scalar().alias("n_skipped")
    return shape.select(
        n_skipped, "*", try_divide("n_cells", matrix_size).alias("density")
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return duplicated pairs with their distinct version count and rating and timestamp ranges."""
    versions = ratings.groupBy(*RATING_COLUMNS).count()
    pairs = versions.groupBy(*PAIR_KEY).agg(
        F.sum("count").alias("n_ratings"),
        count("*").alias("n_versions"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return pairs.filter(col("n_ratings") > 1)


def rater_counts(ratings: DataFrame) -> DataFrame:
    """Return the exact number of distinct users per item as ``n_raters``."""
    return ratings.groupBy("item_id").agg(count_distinct("user_id").alias("n_raters"))


def approx_rater_counts(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users per item, plus a grand total row with a null ``item_id``.

    Only HyperLogLog sketches of ``2 ** precision`` registers are shuffled. The default has a
    standard error of 0.8%, and is nearly exact for small counts.
    """
    sketches = ratings.groupBy("item_id").agg(
        count("*").alias("n"), hll_sketch_agg("user_id", precision).alias("raters")
    )
    total_aggs = (
        coalesce(F.sum("n"), lit(0)).alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
    )
    total = sketches.agg(lit(None).cast("long").alias("item_id"), *total_aggs)
    return total.union(sketches.select("item_id", "n", hll_sketch_estimate("raters")))


def cold_start_counts(ratings: DataFrame) -> DataFrame:
    """Count held-out ratings by whether their user, item and pair appear in the training split."""
    with_split = repartition_by_keys(
        ratings.select(*PAIR_KEY, split_number().alias("split")), "user_id"
    )
    split_counts = (
        count_if(col("split") == index).alias(name) for index, name in enumerate(SPLITS)
    )
    pairs = cut_lineage(with_split.groupBy(*PAIR_KEY).agg(*split_counts))
    holdout = pairs.unpivot(
        [*PAIR_KEY, "train"], ["validation", "test"], "split", "n"
    ).filter("n > 0")
    for key in PAIR_KEY:
        train_ids = (
            pairs.filter("train > 0")
            .select(key, lit(True).alias(f"known_{key}"))
            .distinct()
        )
        holdout = lookup(holdout, cut_lineage(train_ids), key)
    is_known_user = col("known_user_id")
    is_known_item = col("known_item_id")
    status = (
        when(is_known_user & is_known_item, "known")
        .when(is_known_item, "new_user")
        .when(is_known_user, "new_item")
    )
    return holdout.groupBy("split", status.otherwise("both_new").alias("status")).agg(
        F.sum("n").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        F.sum(when(col("train") > 0, col("n")).otherwise(0)).alias("n_leaked"),
    )
