"""User segmentation by k-means clustering of latent factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
)

from tastegrid.functions.vectors import build_vector, distance
from tastegrid.settings import task_count
from tastegrid.sources.storage import cut_lineage

# Convergence tolerances for successive attempts, relative to the vectors' standard deviation.
_TOLERANCES = 1e-2, 1e-4, 1e-8
# MLlib requires an iteration limit. This one is far more than k-means needs to converge.
_MAX_ITERATIONS = 10_000


def cluster_users(
    user_factors: DataFrame,
    width: int,
    segments: int = 16,
    seed: int = 42,
    settled: float = 0.98,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means until a fraction ``settled`` of users is assigned to their nearest centroid.

    Returns:
        The assignments ``(user_id, segment, distance)`` and the centroids
        ``(segment, n_users, centre)``. Each centroid is the exact mean of its cluster, and
        ``distance`` is measured from it.
    """
    points = cut_lineage(
        user_factors.repartition(task_count(user_factors.sparkSession), "user_id")
    )
    variance = expr(" + ".join(f"var_pop(features[{j}])" for j in range(width)))
    (stddev,) = points.agg(sqrt(variance)).first()
    if not stddev:
        return _evaluate_clusters(points.withColumn("segment", lit(0)), width)[:2]
    points = points.withColumn("point", array_to_vector("features"))
    kmeans = KMeans(featuresCol="point", predictionCol="segment", k=segments, seed=seed)
    for tolerance in _TOLERANCES:
        model = (
            kmeans.setMaxIter(_MAX_ITERATIONS).setTol(tolerance * stddev).fit(points)
        )
        assignments, centroids, stable_fraction = _evaluate_clusters(
            model.transform(points).drop("point"), width
        )
        if stable_fraction >= settled:
            return assignments, centroids
    raise ValueError(
        f"k-means came to rest with only {stable_fraction:.1%} of the users settled"
    )


def _evaluate_clusters(
    labelled: DataFrame, width: int
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return assignments, centroids and the fraction of users assigned to the nearest centroid."""
    labelled = cut_lineage(labelled)
    centroid = build_vector("avg(features[{j}])", width).alias("centre")
    centroids = cut_lineage(
        labelled.groupBy("segment").agg(count("*").alias("n_users"), centroid)
    )
    centroid_distance = distance("features", "centre", width)
    assignments = labelled.join(broadcast(centroids), "segment").withColumn(
        "distance", centroid_distance
    )
    all_centroids = explode(centroids.agg(collect_list("centre")).scalar())
    misassigned = assignments.withColumn("centre", all_centroids).filter(
        centroid_distance < col("distance")
    )
    stable_fraction = 1 - try_divide(
        count_distinct("user_id"), centroids.agg(F.sum("n_users")).scalar()
    )
    assignments = assignments.select("user_id", "segment", "distance")
    return assignments, centroids, misassigned.agg(stable_fraction).first()[0]
