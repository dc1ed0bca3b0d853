"""Reduce a model's rank without retraining.

The best rank-k approximation of the prediction matrix U V' is its truncated singular value
decomposition (Eckart and Young, 1936). The user-by-item matrix is never materialized. Each side is
reduced to the small R factor of its QR decomposition, and the product of the two R factors has the
same singular values. Unlike Gram matrices, R factors stay accurate when one vector is very large.
"""

import math
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from tastegrid.functions.batches import Batches, to_list_array, to_matrix
from tastegrid.functions.vectors import dot, multiply_by_matrix
from tastegrid.model import SIDES, Model
from tastegrid.operators.scoring import join_factors

# Number of R factors that each task merges in the tree reduction.
_FAN_IN = 64


class OrderedModel(NamedTuple):
    """A model with the same predictions and its components sorted by decreasing singular value.

    Attributes:
        model: For every k, its first k components are the best rank-k approximation.
        kept_shares: For each rank starting at 1, the retained fraction of the sum of squared
            predictions; None if there are no predictions or all are zero.
    """

    model: Model
    kept_shares: list[float | None]


def order_components(model: Model) -> OrderedModel:
    """Project both sides onto the singular vectors of the predictions, scaling each side equally.

    Redundant components are set to zero, as are those lost to floating-point error next to a
    component about 1e14 times larger. Offsets become ordinary components.
    """
    width = model.params.width
    user_r, item_r = (_compute_r_factor(model.factors(side), width) for side in SIDES)
    u, singular_values, vt = np.linalg.svd(user_r @ item_r.T)
    magnitude = np.hypot.reduce(np.abs(user_r)) @ np.hypot.reduce(np.abs(item_r))
    singular_values[singular_values <= width * np.finfo(float).eps * magnitude] = 0
    scale = np.divide(
        1, np.sqrt(singular_values), out=np.zeros(width), where=singular_values > 0
    )
    projections = item_r.T @ vt.T * scale, user_r.T @ u * scale
    # Normalize the sign of each singular vector pair, which otherwise depends on the partitioning.
    signs = np.sign(
        projections[0][np.abs(projections[0]).argmax(axis=0), np.arange(width)]
    )
    factors = (
        model.factors(side).withColumn(
            "features", multiply_by_matrix("features", projection * signs)
        )
        for side, projection in zip(SIDES, projections)
    )
    params = replace(model.params, rank=width, nonnegative=False, offset_reg=None)
    return OrderedModel(
        Model(*factors, params, model.mean),
        _cumulative_explained_variance(singular_values),
    )


def truncate(model: Model, rank: int) -> Model:
    """Keep the first ``rank`` components of a model from :func:`order_components`."""
    if not 1 <= rank <= model.params.rank:
        raise ValueError(f"rank must be from 1 to {model.params.rank}, got {rank}")
    truncated_features = F.slice("features", 1, rank)
    factors = (
        model.factors(side).withColumn("features", truncated_features) for side in SIDES
    )
    return Model(*factors, replace(model.params, rank=rank), model.mean)


def error_by_rank(ordered_model: OrderedModel, ratings: DataFrame) -> DataFrame:
    """Return ``(rank, kept_share, n_scored, mse)`` for every rank in one pass over the ratings."""
    model = ordered_model.model

    def build_rank_metrics(rank: int, kept_share: float | None):
        error = col("rating") - model.mean - dot("user_vector", "item_vector", rank)
        return struct(
            lit(rank).alias("rank"),
            lit(kept_share).cast("double").alias("kept_share"),
            count("*").alias("n_scored"),
            avg(error * error).alias("mse"),
        )

    rank_metrics = array(
        *(
            build_rank_metrics(*entry)
            for entry in enumerate(ordered_model.kept_shares, 1)
        )
    )
    summary = join_factors(model, ratings, "inner").agg(rank_metrics.alias("reports"))
    return summary.select(inline("reports"))


def _cumulative_explained_variance(singular_values: np.ndarray) -> list[float | None]:
    if not singular_values.any():
        return [None] * len(singular_values)
    cumulative_variance = np.cumsum((singular_values / singular_values[0]) ** 2)
    return (cumulative_variance / cumulative_variance[-1]).tolist()


def _compute_r_factor(factors: DataFrame, width: int) -> np.ndarray:
    """Compute R of the factors' QR decomposition by tree reduction (TSQR; Demmel et al., 2012)."""
    reduce_partition = partial(_reduce_batches_to_r_factor, width)
    df = factors.select("features")
    n_partitions = df.rdd.getNumPartitions()
    df = df.mapInArrow(reduce_partition, "features array<double>")
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        df = df.repartition(n_partitions).mapInArrow(reduce_partition, df.schema)
    stacked = [np.zeros((width, width)), *(row.features for row in df.collect())]
    return np.linalg.qr(np.vstack(stacked), "r")


def _reduce_batches_to_r_factor(width: int, batches: Batches) -> Batches:
    r_factor = np.empty((0, width))
    for batch in batches:
        r_factor = np.linalg.qr(
            np.vstack([r_factor, to_matrix(batch["features"], width)]), "r"
        )
    if len(r_factor):
        yield pa.record_batch({"features": to_list_array(r_factor)})
