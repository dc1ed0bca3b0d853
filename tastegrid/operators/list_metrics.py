"""Ranking quality, item exposure and churn for recommendations ``(user_id, place, item_id)``."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    least,
    lit,
    log2,
)

from tastegrid.functions.vectors import distance
from tastegrid.model import PAIR_KEY, Model
from tastegrid.operators.profile import rater_counts
from tastegrid.operators.recommend import recommend_items
from tastegrid.operators.search import find_top_k_matches
from tastegrid.operators.skew import lookup
from tastegrid.sources.storage import cut_lineage


def backtest(
    model: Model,
    history: DataFrame,
    holdout: DataFrame,
    k: int = 10,
    min_rating: float = 4.0,
) -> DataFrame:
    """Compute :func:`ranking_metrics` for the model's recommendations against later ratings.

    Items rated at least ``min_rating`` in ``holdout`` are relevant. Items in a user's history are
    excluded from both the recommendations and the relevant set. Recommendations are generated and
    evaluated only for users with a factor vector and a relevant item.
    """
    relevant = holdout.filter(col("rating") >= min_rating).select(*PAIR_KEY).distinct()
    relevant = cut_lineage(
        lookup(relevant, model.user_factors.select("user_id"), "user_id", "left_semi")
    )
    seen_pairs = cut_lineage(
        lookup(history.select(*PAIR_KEY), relevant, PAIR_KEY, "left_semi").distinct()
    )
    relevant = relevant.join(seen_pairs, PAIR_KEY, "left_anti")
    return ranking_metrics(
        recommend_items(model, k, seen=history, users=relevant), relevant, k
    )


def ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row with the precision, recall, hit rate and NDCG of top-``k`` recommendations.

    Each metric is averaged over the users in ``relevant``, a table of distinct user-item pairs.
    """
    ideal_dcg_by_count = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    joined = relevant.join(recommendations, PAIR_KEY, "left")
    user_stats = joined.groupBy("user_id").agg(
        count("*").alias("liked"),
        count("place").alias("hits"),
        coalesce(F.sum(1 / log2(col("place") + 1)), lit(0.0)).alias("gain"),
    )
    ideal_dcg = element_at(ideal_dcg_by_count, least("liked", lit(k)).cast("int"))
    return user_stats.agg(
        count("*").alias("n_users"),
        avg(col("hits") / k).alias(f"precision_at_{k}"),
        avg(col("hits") / col("liked")).alias(f"recall_at_{k}"),
        avg((col("hits") > 0).cast("double")).alias("hit_rate"),
        avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def item_exposure(
    recommendations: DataFrame, items: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count, for each of ``items``, its recommendations, first-place rankings and raters."""
    exposure = recommendations.groupBy("item_id").agg(
        count("*").alias("n_lists"), count_if(col("place") == 1).alias("n_first")
    )
    counts = items.select("item_id").join(exposure, "item_id", "left")
    return counts.join(rater_counts(ratings), "item_id", "left").fillna(0)


def churn(model: Model, new_user_factors: DataFrame, k: int = 10) -> DataFrame:
    """Measure how each user's top-``k`` recommendations would change with new factors.

    ``n_shared`` counts the items on both lists, ``same_first`` is whether the top item is
    unchanged, and ``distance`` is the distance between the old and new vectors.
    """
    old_factors = model.user_factors.select("user_id", col("features").alias("old"))
    new_factors = new_user_factors.select("user_id", col("features").alias("new"))
    joined = cut_lineage(old_factors.join(new_factors, "user_id"))
    vectors = joined.unpivot("user_id", ["old", "new"], "age", "features")
    recommendations = find_top_k_matches(
        vectors, model.factors("item"), model.params.width, k
    )
    # Repartition by user so that both aggregations share one shuffle.
    by_pair = recommendations.repartition("user_id").groupBy(*PAIR_KEY)
    shared_items = by_pair.agg(
        count("*").alias("n"), F.max("place").alias("worst")
    ).filter("n = 2")
    overlap = shared_items.groupBy("user_id").agg(
        count("*").cast("int").alias("n_shared"),
        (F.min("worst") == 1).alias("same_first"),
    )
    distances = joined.select(
        "user_id", distance("old", "new", model.params.width).alias("distance")
    )
    report = distances.join(overlap, "user_id", "left").fillna(
        {"n_shared": 0, "same_first": False}
    )
    return report.select("user_id", "n_shared", "same_first", "distance")
