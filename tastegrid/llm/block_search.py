"""Exact top-k search by integer inner product, with block-max pruning (Mallia et al., 2024).

Each vector component is a term. Candidates are partitioned into shards and queries into groups, and
each task searches one shard for one group. It orders the shard's documents, splits them into
contiguous blocks, and records each term's minimum and maximum per block. Weighted by a query, these
sum to an upper bound on the block's scores. Blocks are scored in descending order of bound, using a
per-block forward index, until the bounds fall below the k-th score. Only k rows per query and shard
are shuffled.

Queries are processed in batches, each following its own block order, in rounds of increasing depth.
In a round, a block is read once and scored only against the queries that have reached it and cannot
prune it.

The bounds prune most blocks for sparse or clustered vectors, but few for dense, uniform ones.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
)

from tastegrid.functions.batches import indices_within_groups, find_runs
from tastegrid.operators.skew import top_k_per_group
from tastegrid.settings import group_rows, task_count
from tastegrid.sources.storage import cut_lineage

# Smaller shards increase parallelism, but take longer to reach a high k-th score for pruning.
_MIN_SHARD_ROWS = 2048
# Per-task limits on the (query, block) bounds in memory and on the hits buffered before ranking.
_BOUNDS, _HITS = 4 << 20, 1 << 18
# Factor by which the search depth in each query's block order grows per round.
_GROWTH_FACTOR = 8
# Numeric dtypes, fastest first, each with the limit below which its sums are exact.
_EXACT_TYPES = (
    (np.float32, 2**24),
    (np.float64, 2**52),
    (np.int64, 2**62),
    (object, math.inf),
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(row, vec_id, terms)`` with ``floor(scale * x)`` for each ``embedding`` component.

    ``row`` is a surrogate key that distinguishes duplicate rows. Rows are dropped if the id or
    vector is null, or if any component is null, not finite, or too large for a 64-bit integer.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale).alias("scaled")
    scaled_df = embeddings.select(col("vec_id").cast("long"), scaled).filter(
        "vec_id IS NOT NULL"
    )
    valid_df = scaled_df.filter(forall("scaled", lambda x: F.abs(x) < 2.0**63))
    terms = transform("scaled", lambda x: floor(x)).alias("terms")
    return cut_lineage(
        valid_df.select(monotonically_increasing_id().alias("row"), "vec_id", terms)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = False,
    block_size: int = 8,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``.

    Ties are broken by the smaller id. Every query row gets its own results, fewer than ``k`` if
    there are not enough candidates. Shorter vectors are zero-padded, and scores are clamped to the
    64-bit integer range.

    Args:
        queries: Query vectors from :func:`quantize`.
        candidates: Candidate vectors from :func:`quantize`.
        k: The number of matches per query.
        skip_own: Exclude self-matches. The queries must be rows of ``candidates``.
        block_size: The number of documents per block. Smaller blocks give tighter but more bounds.
    """
    if k < 1 or block_size < 1:
        raise ValueError(
            f"k and block_size must be at least 1, got {k} and {block_size}"
        )
    spark = queries.sparkSession
    n_candidates = candidates.count()
    tile_rows = math.ceil(group_rows(spark) / 8)
    n_groups = max(1, math.ceil(queries.count() / tile_rows))
    parallelism = min(task_count(spark), n_candidates // _MIN_SHARD_ROWS)
    n_shards = max(1, parallelism, math.ceil(n_candidates / tile_rows))

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("row"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    query_df = queries.withColumn("group", hash_bucket(n_groups)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    candidate_df = candidates.withColumn("group", explode_buckets(n_groups)).withColumn(
        "shard", hash_bucket(n_shards)
    )
    tiles_df = query_df.withColumn("is_query", lit(True)).union(
        candidate_df.select("*", lit(False))
    )
    matches_df = tiles_df.groupBy("group", "shard").applyInArrow(
        lambda tile: _search_tile(k, skip_own, block_size, tile),
        "row long, query_id long, vec_id long, score long",
    )
    top_k_df = top_k_per_group(matches_df, ["row"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


class _TopKAccumulator:
    """Tracks each query's top ``k`` rows so far, and the score ``kth`` a new hit must reach."""

    def __init__(self, ids: np.ndarray, k: int, excluded_rows: np.ndarray):
        self._ids = ids
        self._k = k
        self._skip = excluded_rows
        self._hits = [np.empty((3, 0), dtype=np.int64)]
        self._unranked = 0
        self._kth_id = np.full(len(excluded_rows), np.iinfo(np.int64).max)
        self.kth = np.full(len(excluded_rows), np.iinfo(np.int64).min)

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Buffer hits that score at least ``kth``."""
        self._hits.append((queries, rows, scores))
        self._unranked += len(rows)
        if self._unranked > _HITS:
            self.rank()

    def rank(self) -> np.ndarray:
        """Keep the top ``k`` per query, update ``kth``, and return the queries, rows and scores."""
        queries, rows, scores = hits = np.stack(
            list(map(np.concatenate, zip(*self._hits)))
        )
        is_eligible = (scores > self.kth[queries]) | (
            self._ids[rows] <= self._kth_id[queries]
        )
        queries, rows, scores = hits = hits[
            :, is_eligible & (rows != self._skip[queries])
        ]
        hits = hits[:, np.lexsort((self._ids[rows], ~scores, queries))]
        ranks = 1 + indices_within_groups(find_runs(hits[0])[1])
        queries, rows, scores = hits[:, ranks == self._k]
        self.kth[queries], self._kth_id[queries] = scores, self._ids[rows]
        self._hits, self._unranked = [hits[:, ranks <= self._k]], 0
        return self._hits[0]


class BlockIndex:
    """Block-max index with a forward index and per-term minima and maxima for each block."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, block_size: int):
        # Cluster documents by their largest-magnitude term to tighten the bounds.
        dominant_term = np.abs(terms).argmax(axis=1)
        order = np.lexsort(
            (ids, terms[np.arange(len(terms)), dominant_term] > 0, dominant_term)
        )
        terms = terms[order]
        starts = np.arange(0, len(order), block_size)
        self._ids = ids
        self._rows = np.split(order, starts[1:])
        self._forward = np.split(terms, starts[1:])
        maxima = np.maximum.reduceat(terms, starts)
        minima = np.minimum.reduceat(terms, starts)
        self._extremes = np.hstack([maxima, minima])
        self.n_blocks, self.blocks_scored = len(starts), 0

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> np.ndarray:
        """Return query indices, top-k rows and scores, omitting each query's excluded row."""
        # For a negative weight, the upper bound comes from the term's minimum.
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = _as_long(self._extremes @ weights.T)
        bounds_desc = np.sort(bounds, axis=0)[::-1]
        top_k = _TopKAccumulator(self._ids, k, excluded_rows)
        pending = np.ones(bounds.shape, bool)
        depth = k
        while pending.any():
            to_score = pending & (bounds >= bounds_desc[min(depth, self.n_blocks) - 1])
            for block in np.flatnonzero(to_score.any(axis=1)):
                self._score(block, queries, to_score[block].nonzero()[0], top_k)
            top_k.rank()
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            pending &= ~to_score & (bounds >= top_k.kth)
            depth *= _GROWTH_FACTOR
        return top_k.rank()

    def _score(
        self,
        block: int,
        queries: np.ndarray,
        query_idx: np.ndarray,
        top_k: _TopKAccumulator,
    ) -> None:
        scores = _as_long(self._forward[block] @ queries.take(query_idx, axis=0).T)
        self.blocks_scored += len(query_idx)
        if (is_hit := scores >= top_k.kth[query_idx]).any():
            row_idx, col_idx = is_hit.nonzero()
            top_k.add(
                query_idx[col_idx], self._rows[block][row_idx], scores[row_idx, col_idx]
            )


def _as_long(sums: np.ndarray) -> np.ndarray:
    if sums.dtype == object:
        sums = np.clip(sums, -(2**63), 2**63 - 1)
    return sums.astype(np.int64)


def _search_tile(k: int, skip_own: bool, block_size: int, tile: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(tile["terms"]).to_numpy()
    terms = np.zeros((len(tile), max(1, lengths.max())), dtype=np.int64)
    terms[np.arange(terms.shape[1]) < lengths[:, None]] = pc.list_flatten(tile["terms"])
    row_ids, ids, is_query = (
        tile[name].to_numpy() for name in ("row", "vec_id", "is_query")
    )
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    matches = [np.empty((4, 0), dtype=np.int64)]
    if len(query_rows) and len(candidate_rows):
        magnitudes = np.abs(terms.astype(float))
        score_bound = (
            magnitudes[query_rows] @ magnitudes[candidate_rows].max(axis=0)
        ).max()
        terms = terms.astype(
            next(dtype for dtype, limit in _EXACT_TYPES if score_bound < limit)
        )
        index = BlockIndex(ids[candidate_rows], terms[candidate_rows], block_size)
        position_by_row_id = (
            {row_id: i for i, row_id in enumerate(row_ids[candidate_rows])}
            if skip_own
            else {}
        )
        for batch in np.array_split(
            query_rows, math.ceil(len(query_rows) * index.n_blocks / _BOUNDS)
        ):
            excluded_rows = np.array(
                [position_by_row_id.get(row_id, -1) for row_id in row_ids[batch]]
            )
            query_idx, rows, scores = index.search(terms[batch], k, excluded_rows)
            matches.append(
                [
                    row_ids[batch[query_idx]],
                    ids[batch[query_idx]],
                    ids[candidate_rows[rows]],
                    scores,
                ]
            )
    return pa.table(list(np.hstack(matches)), ["row", "query_id", "vec_id", "score"])
