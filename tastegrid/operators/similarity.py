"""Exact and approximate nearest-neighbour search over latent factors."""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    sqrt,
    xxhash64,
)

from tastegrid.functions.batches import Batches, rebatch, to_list_array, to_matrix
from tastegrid.functions.ranking import best_matches
from tastegrid.functions.vectors import build_vector, dot, vector_row_bytes
from tastegrid.model import id_column
from tastegrid.operators.search import sample_query_vectors, find_top_k_matches
from tastegrid.operators.skew import top_k_per_group
from tastegrid.settings import broadcast_bytes, group_rows, task_count
from tastegrid.sources.storage import cut_lineage


def normalize_vectors(factors: DataFrame, width: int) -> DataFrame:
    """L2-normalize ``features``, dropping all-zero vectors."""
    # Divide by the largest absolute component first to avoid overflow or underflow when squaring.
    max_abs = greatest(array_max("features"), -array_min("features"))
    scaled = factors.withColumn("scale", max_abs).filter("scale > 0")
    scaled_features = build_vector("try_divide(features[{j}], scale)", width)
    scaled = scaled.withColumn("features", scaled_features)
    scaled = scaled.withColumn("scale", sqrt(dot("features", "features", width)))
    return scaled.withColumn("features", scaled_features).drop("scale")


def _find_neighbours(queries, candidates, key, width, k, within=None) -> DataFrame:
    queries = queries.withColumn("skip", array(col(key).cast("long")))
    candidates = candidates.withColumnRenamed(key, f"similar_{key}")
    matches = find_top_k_matches(queries, candidates, width, k, within=within)
    return matches.withColumnRenamed("score", "cosine")


def nearest_by_cosine(
    factors: DataFrame, side: str, width: int, k: int = 10
) -> DataFrame:
    """Return each id's exact ``k`` nearest neighbours as ``(id, place, similar id, cosine)``."""
    normalized = normalize_vectors(factors, width)
    return _find_neighbours(normalized, normalized, id_column(side), width, k)


def approx_nearest_by_cosine(
    factors: DataFrame, side: str, width: int, k: int = 10, recall: float = 0.92
) -> DataFrame:
    """Approximate :func:`nearest_by_cosine` by comparing only nearby vectors.

    Pivots sampled from the data partition the unit sphere into cells. Each vector queries its
    nearest cell and is indexed as a candidate in its few nearest cells, so the cost is O(n^1.5).
    The number of cells needed to reach the target ``recall`` is estimated first, using an exact
    search on a few hundred sampled vectors.
    """
    key, spark = id_column(side), factors.sparkSession
    normalized = cut_lineage(
        normalize_vectors(factors, width).repartition(task_count(spark), key)
    )
    n_vectors = normalized.count()
    hashed = normalized.withColumn("hash", xxhash64("features"))
    n_pivots = min(
        math.isqrt(n_vectors), broadcast_bytes(spark) // vector_row_bytes(width)
    )
    pivots = _sample_pivots(hashed, max(1, n_pivots), width)
    n_probes = _estimate_num_probes(normalized, key, pivots, k, recall)
    indexed = cut_lineage(_with_nearest_cells(hashed, pivots, n_probes))
    queries = indexed.select(key, "features", col("cells")[0].alias("region"))
    # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can be returned.
    eligible = top_k_per_group(indexed, ["hash"], [key], k + 1)
    candidates = eligible.select(key, "features", explode("cells").alias("region"))
    matches = cut_lineage(
        _find_neighbours(queries, candidates, key, width, k, within="region")
    )

    # Fall back to an exact search for vectors whose cell has too few candidates.
    complete = matches.filter(col("place") == k)
    if complete.count() == n_vectors:
        return matches
    incomplete = cut_lineage(normalized.join(complete, key, "left_anti"))
    return matches.join(incomplete, key, "left_anti").union(
        _find_neighbours(incomplete, normalized, key, width, k)
    )


def _sample_pivots(hashed: DataFrame, n_pivots: int, width: int) -> Broadcast:
    """Sample up to ``n_pivots`` distinct vectors by hash and broadcast them."""
    sampled_hashes = broadcast(
        hashed.select("hash").distinct().orderBy("hash").limit(n_pivots)
    )
    vectors = (
        hashed.join(sampled_hashes, "hash")
        .dropDuplicates(["hash"])
        .select("features")
        .toArrow()
    )
    pivots = to_matrix(vectors["features"].combine_chunks(), width)
    return hashed.sparkSession.sparkContext.broadcast(np.unique(pivots, axis=0))


def _estimate_num_probes(
    normalized: DataFrame, key: str, pivots: Broadcast, k: int, recall: float
) -> int:
    """Estimate how many cells to index each vector in to reach ``recall`` on sampled queries."""
    width = pivots.value.shape[1]
    batch_rows = group_rows(normalized.sparkSession)
    sample_queries = sample_query_vectors(normalized, width)

    def count_probes(batches: Batches) -> Batches:
        query_cells = best_matches(sample_queries, pivots.value, 1).candidate
        for batch in (batch.sort_by(key) for batch in rebatch(batches, batch_rows)):
            vectors = to_matrix(batch["features"], width)
            matches = best_matches(sample_queries, vectors, k + 1)
            pivot_scores = (pivots.value @ vectors[idx] for idx in matches.candidate)
            target_cells = query_cells[matches.query]
            probes = [
                1 + (scores > scores[cell]).sum()
                for scores, cell in zip(pivot_scores, target_cells)
            ]
            columns = [
                matches.query,
                matches.score,
                batch[key].take(matches.candidate),
                probes,
            ]
            yield pa.record_batch(columns, names=["pilot", "cosine", key, "probes"])

    schema = f"pilot long, cosine double, {normalized.select(key).schema.toDDL()}, probes long"
    probe_counts = normalized.mapInArrow(count_probes, schema)
    top_matches = top_k_per_group(probe_counts, ["pilot"], [desc("cosine"), key], k + 1)
    required_probes = expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY probes)")
    return int(top_matches.filter("place > 1").agg(required_probes).first()[0] or 1)


def _with_nearest_cells(
    normalized: DataFrame, pivots: Broadcast, n_probes: int
) -> DataFrame:
    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch["features"], pivots.value.shape[1])
            cells = best_matches(vectors, pivots.value, n_probes).candidate.astype(
                np.int32
            )
            yield batch.append_column(
                "cells", to_list_array(cells.reshape(batch.num_rows, -1))
            )

    return normalized.mapInArrow(
        assign_cells, f"{normalized.schema.toDDL()}, cells array<int>"
    )
