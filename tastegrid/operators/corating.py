"""Item-item cosine similarity computed directly from the rating matrix, without a model.

A self-join would produce a row for every pair of ratings by the same user. Instead, items are
partitioned into bands and the item-item matrix is computed tile by tile as a blocked sparse
product. Each user's ratings are shuffled as one bounded-size segment per band, and each task
accumulates the segments of its user shard into a dense tile. The tiles are then summed across
shards in strips of rows, and only the top k entries of each row are emitted as DataFrame rows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    xxhash64,
)

from tastegrid.functions.batches import Batches, indices_within_groups, find_runs
from tastegrid.operators.cleaning import get_latest_ratings
from tastegrid.operators.search import rounded_sort_key
from tastegrid.operators.skew import (
    fits_broadcast,
    lookup,
    number_rows,
    top_k_per_group,
)
from tastegrid.settings import group_rows, task_count
from tastegrid.sources.storage import cut_lineage, checkpoint_partitioned

# Cosines that are equal when rounded to this many decimals are treated as ties.
_DECIMALS = 9
# Chunk sizes per task: the number of products computed and segment bytes read at a time.
_PRODUCTS, _SEGMENT_BYTES = 1 << 19, 1 << 20

_PIECE_KEY = "task", "row_band", "column_band"
_STRIP_KEY = "band", "first", "other_band"
_PACKED_STRIP_SCHEMA = (
    "band long, first long, other_band long, cells binary, common binary, cosine binary"
)
_TOP_MATCHES_SCHEMA = "own long, other long, n_common long, cosine double"


def similar_items_by_ratings(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Return each item's top ``k`` matches as ``(item_id, place, similar_item_id, n_common, cosine)``.

    Uses the latest rating of each (user, item) pair. Two items are compared only if at least
    ``min_common`` users rated both. Users with many ratings are neither sampled nor down-weighted.
    Ties are broken by the smaller id.
    """
    spark = ratings.sparkSession
    latest = checkpoint_partitioned(
        get_latest_ratings(ratings, partition_by="user_id").drop("ts")
    )
    item_stats = latest.groupBy("item_id").agg(
        count("*").alias("n"), sqrt(F.sum(col("rating") ** 2)).alias("length")
    )
    eligible_items = item_stats.filter((col("n") >= min_common) & (col("length") > 0))
    items = cut_lineage(number_rows(eligible_items, [], ["item_id"]))
    n_items = items.count()
    n_bands = max(1, math.ceil(n_items / math.isqrt(_max_tile_cells(spark))))
    n_slots = max(1, math.ceil(n_items / n_bands))
    slot_type = "smallint" if n_slots <= 1 << 15 else "int"
    norms = _broadcast_item_norms(items)
    entries = lookup(latest, items, "item_id", "inner").select(
        "user_id",
        (col("position") % n_bands).alias("band"),
        expr(f"{slot_type}(position div {n_bands})").alias("slot"),
        expr("double(rating)" if norms else "rating / length").alias("value"),
    )
    # Spark skips this shuffle unless a hot user or a large item table broke the user partitioning.
    entries = entries.repartition(latest.rdd.getNumPartitions(), "user_id")
    segments = checkpoint_partitioned(_build_segments(entries))
    tiling = _Tiling(
        n_bands, n_slots, _choose_shard_count(segments, n_bands), k, min_common, norms
    )

    order = [rounded_sort_key("cosine", _DECIMALS).desc(), "other"]
    neighbors = top_k_per_group(
        _candidates(_partition_segment_pairs(segments, tiling), tiling),
        ["own"],
        order,
        k,
    )
    for position_col, id_col in (("own", "item_id"), ("other", "similar_item_id")):
        neighbors = lookup(
            neighbors,
            items.select("position", "item_id").toDF(position_col, id_col),
            position_col,
        )
    return neighbors.select("item_id", "place", "similar_item_id", "n_common", "cosine")


def _broadcast_item_norms(items: DataFrame) -> Broadcast | None:
    """Broadcast item L2 norms by position, or return None if there are too many or any overflowed.

    Broadcasting allows normalization to be deferred until after summation. Raw ratings and their
    products have few significant digits, so they shuffle far more compactly than normalized ones.
    """
    if not fits_broadcast(items):
        return None
    norms = (
        items.select("position", "length")
        .toArrow()
        .sort_by("position")["length"]
        .to_numpy()
    )
    sc = items.sparkSession.sparkContext
    return sc.broadcast(norms) if np.isfinite(norms).all() else None


class _Tiling(NamedTuple):
    """Tile layout: the item at position p maps to band ``p % bands`` and slot ``p // bands``.

    If ``lengths`` is set, the dot products must still be divided by the norms of both items.
    """

    bands: int
    slots: int
    shards: int
    k: int
    min_common: int
    lengths: Broadcast | None


class _TileStrip(NamedTuple):
    """A row range of a tile: slots of ``band`` from ``first``, against all of ``other_band``."""

    band: int
    first: int
    other_band: int
    common: np.ndarray
    cosine: np.ndarray

    def pack(self) -> pa.RecordBatch:
        """Serialize the non-empty cells into a single row, with delta-encoded indices."""
        cells = self.common.nonzero()
        deltas = np.diff(np.ravel_multi_index(cells, self.common.shape), prepend=0)
        encoded = map(_byte_shuffle, (deltas, self.common[cells], self.cosine[cells]))
        names = [*_STRIP_KEY, "cells", "common", "cosine"]
        return pa.record_batch(
            [[value] for value in (*self[:3], *encoded)], names=names
        )

    def best(self, tiling: _Tiling) -> pa.RecordBatch:
        """Return the top ``k`` cosines of each row, breaking ties by the smaller slot."""
        row, column = (self.common >= max(1, tiling.min_common)).nonzero()
        item_pos = (self.first + row) * tiling.bands + self.band
        other_pos = column * tiling.bands + self.other_band
        cosine = self.cosine[row, column]
        if tiling.lengths:
            cosine = (
                cosine
                / tiling.lengths.value[item_pos]
                / tiling.lengths.value[other_pos]
            )
        order = np.lexsort((-cosine.round(_DECIMALS), row))
        top_indices = order[indices_within_groups(np.bincount(row)) < tiling.k]
        return pa.record_batch(
            {
                "own": item_pos[top_indices],
                "other": other_pos[top_indices],
                "n_common": self.common[row[top_indices], column[top_indices]],
                "cosine": cosine[top_indices],
            }
        )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group the bytes of 8-byte values by byte position so that unused bytes compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _byte_unshuffle(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.ravel().view(kind)


def _max_tile_cells(spark: SparkSession) -> int:
    return 16 * group_rows(spark)


def _build_segments(entries: DataFrame) -> DataFrame:
    """Group entries into ``(user_id, band, slots, values)``.

    Two parallel arrays take less space than one array of structs.
    """
    segment = collect_list(struct("slot", "value")).alias("segment")
    segments = entries.groupBy("user_id", "band").agg(segment)
    return segments.selectExpr(
        "user_id", "band", "segment.slot slots", "segment.value values"
    )


def _choose_shard_count(segments: DataFrame, n_bands: int) -> int:
    """Choose enough user shards to give every task a work unit (one shard of one tile).

    The count is capped so that a work unit averages at least about one product per tile cell.
    """
    spark = segments.sparkSession
    degrees = segments.groupBy("user_id").agg(F.sum(size("slots")).alias("degree"))
    n_products = degrees.agg(F.sum(col("degree") ** 2 / 2)).first()[0] or 0
    n_work_units = min(task_count(spark), n_products / _max_tile_cells(spark))
    return max(1, math.ceil(n_work_units / (n_bands * (n_bands + 1) / 2)))


def _partition_segment_pairs(segments: DataFrame, tiling: _Tiling) -> DataFrame:
    """Self-join each user's segments and partition the pairs by tile and user shard."""
    n_tasks = task_count(segments.sparkSession)
    row_segments = segments.toDF("user_id", "row_band", "row_slots", "row_values")
    column_segments = segments.toDF(
        "user_id", "column_band", "column_slots", "column_values"
    )
    # A single-rating segment paired with itself would only compare an item with itself.
    has_pairs = (
        "row_band < column_band OR row_band = column_band AND size(row_slots) > 1"
    )
    pairs = row_segments.join(column_segments, "user_id").filter(has_pairs)
    # Diagonal tiles reuse the row segment as the column segment.
    for name in ("column_slots", "column_values"):
        pairs = pairs.withColumn(
            name, expr(f"if(row_band < column_band, {name}, array())")
        )
    # Number the work units consecutively so that they can be assigned to tasks round-robin.
    tile_id = expr("column_band * (column_band + 1) div 2 + row_band")
    work_unit_id = tile_id * tiling.shards + pmod(
        xxhash64("user_id"), lit(tiling.shards)
    )
    assigned = pairs.withColumn("task", (work_unit_id % n_tasks).cast("int")).drop(
        "user_id"
    )
    packed_schema = (
        f"{assigned.schema.toDDL()}, row_sizes array<int>, column_sizes array<int>"
    )
    return assigned.mapInArrow(_pack_segments, packed_schema).repartitionById(
        n_tasks, "task"
    )


def _pack_segments(batches: Batches) -> Batches:
    """Pack each batch into one row per task and tile, with concatenated segments and their sizes.

    Most segments are so short that per-row overhead would otherwise dominate the shuffle.
    """
    for batch in batches:
        pairs = batch.sort_by([(key, "ascending") for key in _PIECE_KEY])
        starts, _ = find_runs(*(pairs[key].to_numpy() for key in _PIECE_KEY))
        bounds = np.append(starts, pairs.num_rows)
        packed = {}
        for name, column in zip(pairs.column_names, pairs.columns):
            if name in _PIECE_KEY:
                packed[name] = column.take(starts)
            else:
                packed[name] = pa.ListArray.from_arrays(
                    column.offsets.take(bounds), column.values
                )
        for side in ("row", "column"):
            sizes = pairs[f"{side}_slots"].value_lengths()
            packed[f"{side}_sizes"] = pa.ListArray.from_arrays(bounds, sizes)
        yield pa.record_batch(packed)


def _candidates(dealt: DataFrame, tiling: _Tiling) -> DataFrame:
    """Return ``(own, other, n_common, cosine)`` for each item position's top ``k`` per band."""
    strip_height = math.ceil(tiling.slots / tiling.shards)

    def sum_tile(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        for strip in _sum_tile(
            tiling.slots, strip_height, key[1].as_py(), key[2].as_py(), batches
        ):
            yield strip.best(tiling) if tiling.shards == 1 else strip.pack()

    def merge_shards(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        common, cosine = (
            np.zeros((strip_height, tiling.slots), dtype) for dtype in (np.int64, float)
        )
        for packed in (row for batch in batches for row in batch.to_pylist()):
            cells = np.cumsum(_byte_unshuffle(packed["cells"], np.int64))
            common.ravel()[cells] += _byte_unshuffle(packed["common"], np.int64)
            cosine.ravel()[cells] += _byte_unshuffle(packed["cosine"], np.float64)
        yield _TileStrip(*(field.as_py() for field in key), common, cosine).best(tiling)

    work_units = dealt.groupBy("task", "row_band", "column_band")
    if tiling.shards == 1:
        return work_units.applyInArrow(sum_tile, _TOP_MATCHES_SCHEMA)
    strips = work_units.applyInArrow(sum_tile, _PACKED_STRIP_SCHEMA)
    # Fix the partition count: strips compress so well that AQE would put too many in one task.
    strips = strips.repartition(task_count(dealt.sparkSession), *_STRIP_KEY)
    return strips.groupBy(*_STRIP_KEY).applyInArrow(merge_shards, _TOP_MATCHES_SCHEMA)


def _sum_tile(
    n_slots: int, strip_height: int, row_band: int, column_band: int, batches: Batches
) -> Iterator[_TileStrip]:
    """Accumulate a tile and yield its strips, plus those of its transpose if it is off-diagonal."""
    common = np.zeros((n_slots, n_slots), dtype=np.int64)
    cosine = np.zeros((n_slots, n_slots))
    sides = "row", "row" if row_band == column_band else "column"
    for batch in batches:
        chunk_size = math.ceil(batch.num_rows * _SEGMENT_BYTES / batch.nbytes)
        for start in range(0, batch.num_rows, chunk_size):
            for cells, products in _iter_outer_products(
                batch.slice(start, chunk_size), sides, n_slots
            ):
                np.add.at(common.ravel(), cells, 1)
                np.add.at(cosine.ravel(), cells, products)
    if row_band == column_band:
        np.fill_diagonal(common, 0)
    for first_slot in range(0, n_slots, strip_height):
        rows = slice(first_slot, first_slot + strip_height)
        yield _TileStrip(row_band, first_slot, column_band, common[rows], cosine[rows])
        if row_band != column_band:
            yield _TileStrip(
                column_band, first_slot, row_band, common.T[rows], cosine.T[rows]
            )


def _iter_outer_products(packed: pa.RecordBatch, sides: tuple[str, str], n_slots: int):
    """Yield outer products of segment pairs as (flat tile index, product), in bounded chunks."""

    def flatten_sides(name: str, kind: type) -> list[np.ndarray]:
        return [np.asarray(packed[f"{side}_{name}"].flatten(), kind) for side in sides]

    row_slot, column_slot = flatten_sides("slots", np.int64)
    row_value, column_value = flatten_sides("values", np.float64)
    row_sizes, column_sizes = flatten_sides("sizes", np.int64)
    pair_index = np.repeat(np.arange(len(row_sizes)), row_sizes)
    column_starts = (np.cumsum(column_sizes) - column_sizes)[pair_index]
    fanout = column_sizes[pair_index]
    split_points = np.searchsorted(
        np.cumsum(fanout), np.arange(_PRODUCTS, fanout.sum(), _PRODUCTS)
    )
    for chunk in np.split(np.arange(len(pair_index)), split_points):
        left = np.repeat(chunk, fanout[chunk])
        right = column_starts[left] + indices_within_groups(fanout[chunk])
        yield row_slot[left] * n_slots + column_slot[right], row_value[
            left
        ] * column_value[right]
