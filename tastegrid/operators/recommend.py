"""Top-k item and user recommendations, and prediction explanations."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
)

from tastegrid.functions.vectors import dot, vector_row_bytes
from tastegrid.model import PAIR_KEY, SIDES, AlsParams, Model
from tastegrid.operators.equations import sum_equations
from tastegrid.operators.factors import enforce_factor_width
from tastegrid.operators.least_squares import (
    build_ridge_solver,
    solve,
    update_user_factors,
)
from tastegrid.operators.profile import rater_counts
from tastegrid.operators.search import rounded_sort_key, find_top_k_matches
from tastegrid.operators.skew import (
    HotKeys,
    fits_broadcast,
    grid_join,
    lookup,
    matching_shuffles,
    salted_join,
    top_k_per_group,
)
from tastegrid.settings import group_rows
from tastegrid.sources.storage import cut_lineage, checkpoint_partitioned


def recommend_items(
    model: Model,
    k: int = 10,
    *,
    seen: DataFrame | None = None,
    users: DataFrame | None = None,
    decimals: int | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return each user's top ``k`` items as ``(user_id, place, item_id, score)``.

    Ties are broken by the smaller item id.

    Args:
        model: The model that provides the user and item factors.
        k: The number of recommendations per user.
        seen: User-item pairs to exclude.
        users: Recommend only for the ids in this table's ``user_id`` column.
        decimals: Compare scores after rounding them to this many decimals.
        recall: Target recall. Below 1, the search stops once about this fraction of the true top
            items is found.
    """
    user_factors, item_factors = map(model.factors, SIDES)
    if users is not None:
        target_users = cut_lineage(users.select("user_id").distinct())
        user_factors = lookup(user_factors, target_users, "user_id", "left_semi")
        seen = (
            None if seen is None else lookup(seen, target_users, "user_id", "left_semi")
        )
    options = {"exclude": seen, "decimals": decimals, "recall": recall}
    recommendations = find_top_k_matches(
        user_factors, item_factors, model.params.width, k, **options
    )
    return recommendations.withColumn("score", model.mean + col("score"))


def recommend_users(
    model: Model, k: int = 100, *, seen: DataFrame | None = None
) -> DataFrame:
    """Return each item's top users as ``(item_id, place, user_id, score)``, excluding ``seen``."""
    user_factors, item_factors = map(model.factors, SIDES)
    recommendations = find_top_k_matches(
        item_factors, user_factors, model.params.width, k, exclude=seen
    )
    return recommendations.withColumn("score", model.mean + col("score"))


def filter_unknown_users(ratings: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Return the ratings of users who are missing from ``user_factors``."""
    return lookup(ratings, user_factors.select("user_id"), "user_id", "left_anti")


def recommend_by_fold_in(model: Model, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Recommend unrated items to the users in ``ratings``, solving their factors on the fly."""
    centred = ratings.withColumn("rating", col("rating") - model.mean)
    user_factors = update_user_factors(centred, model.item_factors, model.params).drop(
        "n_ratings"
    )
    return recommend_items(replace(model, user_factors=user_factors), k, seen=ratings)


def recommend_popular(ratings: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the unseen items with the most raters to each user in ``seen``."""
    # Express popularity as a rank-1 model in which every user has the same vector.
    popularity = array(col("n_raters").cast("double")).alias("features")
    item_factors = cut_lineage(rater_counts(ratings).select("item_id", popularity))
    seen = cut_lineage(seen.select(*PAIR_KEY))
    user_factors = seen.select("user_id").distinct().withColumn("features", lit([1.0]))
    recommendations = recommend_items(
        Model(user_factors, item_factors, AlsParams(rank=1)), k, seen=seen
    )
    return recommendations.withColumn("n_raters", col("score").cast("long")).drop(
        "score"
    )


def explain_predictions(
    requests: DataFrame,
    ratings: DataFrame,
    item_factors: DataFrame,
    params: AlsParams = AlsParams(),
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` rated items that contribute most to each request's prediction.

    A user's vector is ``inverse(A)`` times the sum of ``rating * x`` over their ratings, so the
    prediction for an item y decomposes into one term ``rating * x' inverse(A) y`` per rating.
    ``inverse(A) y`` is solved once per requested pair and joined to the items that the user rated.

    Returns:
        The requests' columns, ``place``, ``because_item_id``, ``contribution`` and ``prediction``.
        Requests for an item without factors or a user without ratings produce no rows.
    """
    spark, width = requests.sparkSession, params.width
    items = enforce_factor_width(item_factors.select("item_id", "features"), width)
    is_broadcast = fits_broadcast(items, vector_row_bytes(width))

    def join_item_factors(df: DataFrame, key: str = "item_id") -> DataFrame:
        if "features" in df.columns:
            return df
        return lookup(
            df, items.toDF(key, "features"), key, "inner", vector_row_bytes(width)
        )

    def checkpoint_pairs_by_user(
        df: DataFrame, hot_keys: HotKeys, n_partitions: int, *aggs: Column
    ) -> DataFrame:
        """Checkpoint one row per pair whose item has factors, partitioned by user."""
        # Duplicates of hot users must be collapsed first, so with skew, shuffle by pair instead.
        df = df if hot_keys else df.repartition(n_partitions, "user_id")
        pairs = join_item_factors(
            df.groupBy(*PAIR_KEY).agg(*aggs) if aggs else df.distinct()
        )
        # Vectors are much larger than pairs, so drop broadcast factors and rejoin them when needed.
        pairs = pairs.drop("features") if is_broadcast else pairs
        # Spark skips this shuffle if the pairs are still partitioned by user.
        return checkpoint_partitioned(
            hot_keys.split(pairs)
            .repartition(n_partitions, *hot_keys.columns)
            .drop(hot_keys.salt)
        )

    request_keys = requests.select(*PAIR_KEY).dropna()
    request_hot_keys = HotKeys.find(request_keys, "user_id")
    rating_hot_keys = HotKeys.find(ratings, "user_id")
    with matching_shuffles(
        spark, max(request_hot_keys.n_rows, rating_hot_keys.n_rows)
    ) as n_partitions:
        requested_pairs = checkpoint_pairs_by_user(
            request_keys, request_hot_keys, n_partitions
        )
        history = lookup(
            ratings,
            requested_pairs.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        aggs = count("*").alias("n"), F.sum("rating").alias("target")
        rated_pairs = checkpoint_pairs_by_user(
            history, rating_hot_keys, n_partitions, *aggs
        )

        weighted = join_item_factors(rated_pairs).withColumn(
            "weight", expr("double(n)")
        )
        equations = sum_equations(weighted, "user_id", width).withColumnRenamed(
            "rhs", "rated"
        )
        requested_pairs = join_item_factors(requested_pairs).withColumnRenamed(
            "features", "rhs"
        )
        linear_systems = salted_join(requested_pairs, equations, "user_id", "inner")
        prediction = dot("features", "rated", width).alias("prediction")
        solved = solve(linear_systems, build_ridge_solver(params, "user"))
        solved = cut_lineage(
            solved.select(*PAIR_KEY, prediction, col("features").alias("direction"))
        )

    # This many-to-many join multiplies each user's rows, so use a much lower hot-key threshold.
    hot_key_threshold = math.isqrt(16 * group_rows(spark))
    rated_pairs = rated_pairs.withColumnRenamed("item_id", "because_item_id")
    terms = join_item_factors(
        grid_join(solved, rated_pairs, ["user_id"], hot_key_threshold, n_partitions),
        "because_item_id",
    )
    terms = terms.withColumn(
        "contribution", col("target") * dot("direction", "features", width)
    )
    top_terms = top_k_per_group(
        terms,
        PAIR_KEY,
        [rounded_sort_key("contribution", 6).desc(), "because_item_id"],
        k,
    )
    explanation = struct("place", "because_item_id", "contribution", "prediction")
    explanations = top_terms.groupBy(*PAIR_KEY).agg(
        collect_list(explanation).alias("reasons")
    )
    explained = salted_join(requests, explanations, PAIR_KEY, "inner")
    return explained.select(*requests.columns, inline("reasons"))
