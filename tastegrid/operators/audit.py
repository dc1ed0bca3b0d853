"""Audit a stored model for vectors that would cause errors or misleading results when served."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, size, when

from tastegrid.functions.vectors import build_vector, is_valid_vector, vector_row_bytes
from tastegrid.model import union_sides
from tastegrid.operators.skew import lookup
from tastegrid.sources.storage import cut_lineage


def audit_factors(
    user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame, width: int
) -> DataFrame:
    """Return ``(side, id, n_ratings, status, first_id)`` for every id in the factors or ratings.

    The status is the first match among "missing", "null_vector", "wrong_length", "not_finite",
    "all_zero", "duplicate" and "ok". A duplicate has the same vector as another id on its side, and
    ``first_id`` is the smallest id with that vector. The ratings are scanned once for both sides.
    """
    rating_ids = ratings.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    )
    counts = rating_ids.groupBy("side", "id").count()
    statuses = _classify_vectors(union_sides(user_factors, item_factors), width)
    return statuses.join(counts, ["side", "id"], "full").selectExpr(
        "side",
        "id",
        "coalesce(count, 0) AS n_ratings",
        "coalesce(status, 'missing') AS status",
        "first_id",
    )


def _classify_vectors(factors: DataFrame, width: int) -> DataFrame:
    """Assign a status to each vector.

    Most ids may share a default vector, which would skew a window partition, so duplicates are
    found with an aggregation instead.
    """
    defect = (
        when(col("features").isNull(), "null_vector")
        .when(size("features") != width, "wrong_length")
        .when(~is_valid_vector("features", width), "not_finite")
        .when((array_min("features") == 0) & (array_max("features") == 0), "all_zero")
    )
    # Adding zero normalizes -0.0 to 0.0.
    vector = when(col("defect").isNull(), build_vector("features[{j}] + 0D", width))
    checked = (
        factors.withColumn("defect", defect)
        .withColumn("vector", vector)
        .drop("features")
    )
    by_vector = checked.filter("defect IS NULL").groupBy("side", "vector")
    duplicates = by_vector.agg(
        F.min("id").alias("first_id"), count("*").alias("n")
    ).filter("n > 1")
    # The join's hash table stores each vector twice: as the key and in the row.
    joined = lookup(
        checked,
        cut_lineage(duplicates),
        ["side", "vector"],
        row_bytes=2 * vector_row_bytes(width),
    )
    status = "coalesce(defect, if(first_id IS NULL, 'ok', 'duplicate')) AS status"
    return joined.selectExpr("side", "id", status, "first_id")
