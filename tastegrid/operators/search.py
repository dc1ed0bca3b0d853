"""Dot-product search between two tables of vectors without a cross join.

A small candidate table is broadcast as a single matrix. A large one is split into shards and the
queries into blocks, and each (block, shard) tile is scored as a matrix product of bounded size.
In both cases, only the selected pairs are materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    rint,
    sequence,
    xxhash64,
)

from tastegrid.functions.batches import Batches, rebatch, find_runs, to_matrix
from tastegrid.functions.ranking import ApproximationConfig, best_matches
from tastegrid.functions.vectors import vector_row_bytes
from tastegrid.operators.factors import enforce_factor_width
from tastegrid.operators.skew import (
    deterministic_columns,
    fits_broadcast,
    lookup,
    top_k_per_group,
)
from tastegrid.settings import group_rows, task_count
from tastegrid.sources.storage import cut_lineage

# Target number of rows per output Arrow batch.
_RESULT_ROWS = 100_000
# Number of queries whose exact matches are used to calibrate an approximate search.
_NUM_SAMPLE_QUERIES = 300
_TILE_KEYS = ("cell", "block", "shard")

# Each chunk holds parallel arrays: query indices, candidate indices and one per computed value.
ScoredChunks = Iterable[tuple[np.ndarray, ...]]


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    width: int,
    k: int,
    *,
    exclude: DataFrame | None = None,
    within: str | None = None,
    decimals: int | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return each query's top ``k`` candidates by dot product, breaking ties by smallest id.

    Args:
        queries: Key columns and ``features``. An optional ``skip`` column lists candidate ids to
            exclude for that query.
        candidates: One id column and ``features``.
        width: The vector dimension.
        k: The number of matches per query.
        exclude: Pairs of query keys and candidate ids to exclude, as an alternative to ``skip``.
        within: An integer column in both tables. Queries only match candidates with the same value.
        decimals: Round scores to this many decimals before comparing them.
        recall: Target recall. Below 1, the search stops early and finds about this fraction of the
            exact matches.

    Returns:
        The query keys, the 1-based rank ``place``, the candidate id and ``score``.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            f"k must be at least 1 and recall in (0, 1], got {k} and {recall}"
        )
    approximation = (
        ApproximationConfig(recall, sample_query_vectors(queries, width))
        if recall < 1
        else None
    )

    def scorer(query_vectors, candidate_vectors, excluded) -> ScoredChunks:
        matches = best_matches(
            query_vectors, candidate_vectors, k, excluded, decimals, approximation
        )
        yield matches.query, matches.candidate, matches.score, (
            matches.place + 1
        ).astype(np.int32)

    value_types = {"score": "double", "place": "int"}
    search = _Search.of(queries, candidates, width, scorer, value_types, within)
    queries, candidates = search.checked(queries, candidates)
    if within is None and fits_broadcast(candidates, vector_row_bytes(width)):
        matches = _search_broadcast(search, queries, candidates, exclude)
    else:
        tiling = _Tiling.of(queries, candidates, within)
        matches = _search_tiled(search, tiling, exclude)
        if tiling.is_sharded:
            order_by = [rounded_sort_key("score", decimals).desc(), search.candidate]
            matches = top_k_per_group(matches.drop("place"), search.keys, order_by, k)
    return matches.select(*search.keys, "place", search.candidate, "score")


def sample_query_vectors(queries: DataFrame, width: int) -> np.ndarray:
    """Sample a few hundred query vectors deterministically by key hash."""
    ordered = enforce_factor_width(queries, width).orderBy(
        xxhash64(*deterministic_columns(queries))
    )
    vectors = ordered.limit(_NUM_SAMPLE_QUERIES).select("features").collect()
    return np.array([row.features for row in vectors]).reshape(-1, width)


def score_all_pairs(queries: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Compute the dot product ``score`` for every query-candidate pair."""

    def scorer(query_vectors, candidate_vectors, _excluded) -> ScoredChunks:
        step = max(1, _RESULT_ROWS // len(candidate_vectors))
        for start in range(0, len(query_vectors), step):
            scores = query_vectors[start : start + step] @ candidate_vectors.T
            query_idx, candidate_idx = np.indices(scores.shape).reshape(2, -1)
            yield start + query_idx, candidate_idx, scores.ravel()

    search = _Search.of(queries, candidates, width, scorer, {"score": "double"})
    queries, candidates = search.checked(queries, candidates)
    if fits_broadcast(candidates, vector_row_bytes(width)):
        return _search_broadcast(search, queries, candidates)
    return _search_tiled(search, _Tiling.of(queries, candidates))


def rounded_sort_key(score_col: str, decimals: int | None) -> Column:
    """Return a sort key that produces the same ties as the rounding applied within each task."""
    return (
        col(score_col)
        if decimals is None
        else rint(col(score_col) * 10.0**decimals) + 0.0
    )


class _Search(NamedTuple):
    """The scorer and schema information that a task needs to produce result rows."""

    keys: list[str]
    candidate: str
    values: list[str]
    schema: str
    width: int
    scorer: Callable[[np.ndarray, np.ndarray, tuple | None], ScoredChunks]

    @classmethod
    def of(
        cls, queries, candidates, width, scorer, value_types, within=None
    ) -> "_Search":
        non_key_cols = ("features", "skip", within)
        keys = [name for name in queries.columns if name not in non_key_cols]
        (candidate_col,) = (
            name for name in candidates.columns if name not in non_key_cols
        )
        value_ddl = ", ".join(f"{name} {dtype}" for name, dtype in value_types.items())
        schema = (
            f"{queries.select(*keys).schema.toDDL()}, {candidate_col} long, {value_ddl}"
        )
        return cls(keys, candidate_col, list(value_types), schema, width, scorer)

    def checked(
        self, queries: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Enforce the vector width on both tables and cast candidate ids to long, as tasks expect."""
        candidates = candidates.withColumn(
            self.candidate, col(self.candidate).cast("long")
        )
        return enforce_factor_width(queries, self.width), enforce_factor_width(
            candidates, self.width
        )

    def with_skips(
        self, queries: DataFrame, excluded_pairs: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Add a ``skip`` column listing each query's excluded candidate ids."""
        skip = collect_set(col(self.candidate).cast("long")).alias("skip")
        return queries.join(excluded_pairs.groupBy(*keys).agg(skip), keys, "left")

    def score(
        self, queries, skip: pa.ListArray | None, ids, candidates
    ) -> ScoredChunks:
        """Run the scorer. The candidates must be sorted by their ``ids``."""
        if skip is None:
            return self.scorer(queries, candidates, None)
        query_idx = skip.value_parent_indices().to_numpy()
        skipped_ids = skip.flatten().to_numpy()
        candidate_idx = np.minimum(np.searchsorted(ids, skipped_ids), len(ids) - 1)
        is_present = ids[candidate_idx] == skipped_ids
        return self.scorer(
            queries, candidates, (query_idx[is_present], candidate_idx[is_present])
        )

    def score_tiles(self, batch: pa.RecordBatch, ids: np.ndarray) -> ScoredChunks:
        """Score a batch of complete tiles, each sorted with candidates before queries."""
        vectors = to_matrix(batch["features"], self.width)
        skip = _get_skip_lists(batch)
        starts, lengths = find_runs(*(batch[name].to_numpy() for name in _TILE_KEYS))
        n_queries = np.add.reduceat(
            batch["is_query"].to_numpy(zero_copy_only=False), starts
        )
        for start, query_start, end in zip(
            starts, starts + lengths - n_queries, starts + lengths
        ):
            if start < query_start < end:
                q_slice = slice(query_start, end)
                c_slice = slice(start, query_start)
                scored = self.score(
                    vectors[q_slice],
                    skip and skip[q_slice],
                    ids[c_slice],
                    vectors[c_slice],
                )
                yield from (
                    (query_start + q_idx, start + c_idx, *rest)
                    for q_idx, c_idx, *rest in scored
                )

    def emit(
        self, queries: pa.RecordBatch, ids: np.ndarray, scored: ScoredChunks
    ) -> Batches:
        """Yield scored pairs as Arrow batches, mapping row indices to keys and candidate ids."""
        for chunks in _buffer_results(scored):
            query_idx, candidate_idx, *values = map(np.concatenate, zip(*chunks))
            columns = [
                *queries.select(self.keys).take(query_idx).columns,
                ids[candidate_idx],
                *values,
            ]
            yield pa.record_batch(
                columns, names=[*self.keys, self.candidate, *self.values]
            )


def _get_skip_lists(batch: pa.RecordBatch) -> pa.ListArray | None:
    return batch["skip"] if "skip" in batch.column_names else None


def _buffer_results(scored: ScoredChunks) -> Iterator[list]:
    buffer, buffered_rows = [], 0
    for chunk in scored:
        buffer.append(chunk)
        buffered_rows += len(chunk[0])
        if buffered_rows >= _RESULT_ROWS // 2:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield buffer


def _max_block_rows(df: DataFrame) -> int:
    """Return the maximum number of queries per tile.

    Shards are larger than blocks because each extra shard adds another set of results per query.
    """
    return max(1, group_rows(df.sparkSession) // 16)


def _search_broadcast(
    search: _Search,
    queries: DataFrame,
    candidates: DataFrame,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Score queries against candidates already known to fit within the broadcast limit."""
    spark = queries.sparkSession
    block_rows = _max_block_rows(queries)
    table = candidates.toArrow().sort_by(search.candidate)
    matrix = to_matrix(table["features"].combine_chunks(), search.width)
    candidates_bc = spark.sparkContext.broadcast(
        (table[search.candidate].to_numpy(), matrix)
    )
    if exclude is not None:
        # Keep only exclusions of actual candidates, so no skip list outgrows the broadcast table.
        candidate_ids = broadcast(candidates.select(search.candidate))
        excluded_pairs = exclude.join(candidate_ids, search.candidate, "left_semi")
        queries = search.with_skips(queries, excluded_pairs, search.keys)

    def score_batches(batches: Batches) -> Batches:
        ids, vectors = candidates_bc.value
        for batch in rebatch(batches, block_rows):
            if len(ids):
                query_vectors = to_matrix(batch["features"], search.width)
                yield from search.emit(
                    batch,
                    ids,
                    search.score(query_vectors, _get_skip_lists(batch), ids, vectors),
                )

    # Scoring is expensive relative to row size, so repartition even small inputs across all cores.
    repartitioned = queries.repartition(task_count(spark), *search.keys)
    return repartitioned.mapInArrow(score_batches, search.schema)


class _Tiling(NamedTuple):
    """Queries and candidates with each row's ``cell`` and its ``blocks`` and ``shards`` counts."""

    queries: DataFrame
    candidates: DataFrame
    is_sharded: bool

    @classmethod
    def of(
        cls, queries: DataFrame, candidates: DataFrame, within: str | None = None
    ) -> "_Tiling":
        cell = col(within) if within else lit(0)
        dfs = [
            df.withColumns({"cell": cell, "is_query": lit(is_query)})
            for df, is_query in ((queries, True), (candidates, False))
        ]
        combined = DataFrame.union(*(df.select("cell", "is_query") for df in dfs))
        spark = combined.sparkSession
        count_exprs = [
            ceil(count_if("is_query") / _max_block_rows(combined)).alias("blocks"),
            ceil(count_if(~col("is_query")) / group_rows(spark)).alias("shards"),
        ]
        if within is None:
            blocks, shards = (
                max(1, count) for count in combined.agg(*count_exprs).first()
            )
            # With few tiles, use smaller blocks so that every core gets a tile. Each block
            # replicates all candidates, so add no more blocks than that requires.
            blocks = max(blocks, spark.sparkContext.defaultParallelism // shards)
            count_cols, is_sharded = {
                "blocks": lit(blocks),
                "shards": lit(shards),
            }, shards > 1
        else:
            large_cells = cut_lineage(
                combined.groupBy("cell")
                .agg(*count_exprs)
                .filter("blocks > 1 OR shards > 1")
            )
            dfs = [lookup(df, large_cells, "cell") for df in dfs]
            count_cols = {name: greatest(name, lit(1)) for name in ("blocks", "shards")}
            is_sharded = not large_cells.filter("shards > 1").isEmpty()
        return cls(*(df.withColumns(count_cols) for df in dfs), is_sharded)


def _hash_salt(count_col: str, *keys: str) -> Column:
    return pmod(xxhash64(*keys), col(count_col))


def _explode_salts(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _search_tiled(
    search: _Search, tiling: _Tiling, exclude: DataFrame | None = None
) -> DataFrame:
    """Score every query block against every candidate shard in the same cell."""
    spark = tiling.queries.sparkSession
    num_partitions = task_count(spark)
    batch_rows = group_rows(spark)
    candidates = tiling.candidates.withColumn(
        "shard", _hash_salt("shards", search.candidate)
    )
    queries = tiling.queries.withColumn("block", _hash_salt("blocks", *search.keys))
    queries = queries.withColumn("shard", _explode_salts("shards"))
    if exclude is not None:
        # Build one skip list per query and shard, so its length is bounded by the shard size.
        candidate_shards = candidates.select(search.candidate, "cell", "shard")
        excluded_pairs = exclude.select(*search.keys, search.candidate)
        excluded_pairs = lookup(
            excluded_pairs, candidate_shards, search.candidate, "inner"
        )
        queries = search.with_skips(
            queries, excluded_pairs, [*search.keys, "cell", "shard"]
        )
    candidates = candidates.withColumn("block", _explode_salts("blocks"))

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, batch_rows, _TILE_KEYS):
            ids = batch[search.candidate].fill_null(0).to_numpy()
            yield from search.emit(batch, ids, search.score_tiles(batch, ids))

    # Assign a cell's tiles round-robin; hash partitioning would give some tasks several of them.
    partition_id = expr(
        f"int(pmod(hash(cell) + block * shards + shard, {num_partitions}))"
    )
    return (
        queries.unionByName(candidates, allowMissingColumns=True)
        .repartitionById(num_partitions, partition_id)
        .drop("blocks", "shards")
        .sortWithinPartitions(*_TILE_KEYS, "is_query", search.candidate)
        .mapInArrow(score_batches, search.schema)
    )
