"""Cluster near-duplicate documents with SimHash (Charikar, 2002) and deletion variants.

If two fingerprints within Hamming distance d are split into ``d // 2 + 1`` segments, some segment
differs by at most one bit, and matches exactly once that bit is masked as a wildcard. Each
fingerprint therefore gets one signature per bit (its segment with that bit masked), and only
fingerprints that share a signature are compared. Segments are about twice as long as exact
matching would allow, which keeps false-positive candidates rare.

Fingerprints are deduplicated first. The equi-join runs over sorted signatures within each task,
which verifies candidate pairs locally and emits only a spanning forest of the edges.

In a very large corpus, thousands of fingerprints can share a signature by chance. These buckets
avoid an all-pairs comparison: two close fingerprints also match exactly in one of ``d + 1`` blocks
of the bits outside their segment, so that block serves as a secondary join key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tastegrid.functions.batches import Batches, rebatch, find_runs
from tastegrid.llm.documents import document_key, text, row_struct
from tastegrid.operators.graph import connected_components, union_find
from tastegrid.operators.skew import (
    HotKeys,
    deterministic_columns,
    salted_join,
    top_k_per_group,
)
from tastegrid.settings import group_rows, task_count
from tastegrid.sources.storage import cut_lineage

FINGERPRINT_BITS = 64
# XXH64 seed for hashing shingles; matches Spark's xxhash64.
HASH_SEED = 42

# Number of shingle hashes per batch when counting bits.
_SHINGLE_BATCH_SIZE = 1 << 15
# Bucket size above which a signature's comparisons are distributed across tasks.
_BUCKET_ROWS = 2048
# Up to this bucket size, comparing all pairs is faster than sorting by the remaining bits.
_SMALL_BUCKET_ROWS = 64


def simhash(data: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text; see :func:`cluster_near_duplicates`."""
    words = data.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for batch in (
        hashes[i : i + _SHINGLE_BATCH_SIZE]
        for i in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words is a single shingle, and texts
    with no words have fingerprint 0. Fingerprints within Hamming distance ``max_distance`` are
    linked, and ``component_id`` is the smallest id in the connected component. Rows with a null id
    are linked like any other; a cluster of only such rows has a null ``component_id``.
    """
    members = _assign_clusters(docs, shingle_words, max_distance)
    component_ids = members.groupBy("label").agg(
        F.min("key.doc_id").alias("component_id")
    )
    # Salt any cluster that exceeds one task's share of the rows.
    skew_threshold = min(
        1 + members.count() // task_count(docs.sparkSession),
        group_rows(docs.sparkSession),
    )
    clustered = salted_join(members, component_ids, "label", above=skew_threshold)
    return clustered.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`cluster_near_duplicates` cluster."""
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias("key")
    kept_keys = (
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy("label")
        .agg(min_key)
        .select("key")
    )
    tie_break = xxhash64(lit(0), *deterministic_columns(docs)).alias("tie_break")
    rows = salted_join(
        docs.select(document_key(), tie_break, row_struct()),
        kept_keys,
        "key",
        "left_semi",
    )
    return top_k_per_group(rows, ["key"], ["tie_break"], 1).select("row.*")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and cluster ``label``."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(data.as_py(), shingle_words) for data in texts], pa.int64()
        )

    fingerprints = docs.select(
        document_key(), fingerprint(text().cast("binary")).alias("fingerprint")
    )
    fingerprints = cut_lineage(fingerprints)
    edges = cut_lineage(link_fingerprints(fingerprints, max_distance))
    labels = connected_components(edges, salted_join).toDF("fingerprint", "label")
    # Labels are member fingerprints, so a fingerprint with no edges can serve as its own label.
    labelled = salted_join(fingerprints, labels, "fingerprint")
    return cut_lineage(labelled.withColumn("label", coalesce("label", "fingerprint")))


def build_wildcard_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature mask and the side mask for each wildcard bit.

    A pair is compared only if it differs under the side mask. A pair that matches on a whole
    segment shares all of that segment's signatures, so it is compared only under the first one.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, got {max_distance}"
        )
    bits = np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64))
    starts, sizes = find_runs(
        np.arange(FINGERPRINT_BITS) * (max_distance // 2 + 1) // FINGERPRINT_BITS
    )
    signature_masks = np.repeat(np.bitwise_or.reduceat(bits, starts), sizes) ^ bits
    bits[starts] = -1
    return signature_masks, bits


def build_outside_segment_masks(max_distance: int) -> np.ndarray:
    """Return ``max_distance + 1`` rows of masks that partition the bits outside each wildcard's segment."""
    bits = np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64))
    segments = build_wildcard_masks(max_distance)[0] | bits
    splits = (
        np.array_split(bits[bits & segment == 0], max_distance + 1)
        for segment in segments
    )
    return np.array([list(map(np.bitwise_or.reduce, blocks)) for blocks in splits]).T


def link_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all close ``fingerprint`` pairs."""
    signature_masks, side_masks = build_wildcard_masks(max_distance)

    def apply_mask(masks: np.ndarray):
        return col("fingerprint").bitwiseAND(lit(masks)[col("wildcard")])

    n_tasks = task_count(df.sparkSession)
    batch_rows = group_rows(df.sparkSession)
    distinct = df.select("fingerprint").distinct().repartition(n_tasks)
    variants = distinct.withColumn(
        "wildcard", explode(sequence(lit(0), lit(FINGERPRINT_BITS - 1)))
    )
    variants = variants.withColumn("variant", apply_mask(signature_masks))

    # Salt hot signatures and assign each pair of salts its own tile, so no candidate pair is missed.
    hot_keys = HotKeys.find(
        variants, "wildcard", "variant", above=min(_BUCKET_ROWS, batch_rows)
    )
    tiled = hot_keys.with_pieces(variants, "pieces").selectExpr(
        "*",
        "pmod(hash(fingerprint), pieces) AS own",
        "explode(sequence(0, pieces - 1)) AS other",
    )
    tile = expr("bigint(least(own, other)) * pieces + greatest(own, other)").alias(
        "tile"
    )
    partition_keys = "wildcard", apply_mask(signature_masks), "tile"
    buckets = (
        tiled.select("fingerprint", "wildcard", tile)
        .repartition(n_tasks, *partition_keys)
        .withColumns(
            {"variant": apply_mask(signature_masks), "side": apply_mask(side_masks)}
        )
        .sortWithinPartitions("variant", "wildcard", "tile", "side")
    )
    build_forests = partial(_build_spanning_forests, max_distance, batch_rows)
    return buckets.mapInArrow(build_forests, "a long, b long").distinct()


def _build_spanning_forests(
    max_distance: int, batch_rows: int, batches: Batches
) -> Batches:
    block_masks = build_outside_segment_masks(max_distance)
    for batch in rebatch(batches, batch_rows, ["variant", "wildcard", "tile"]):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_index = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        sides = batch["side"].to_numpy()
        for rows, sizes in _iter_candidate_groups(batch, block_masks):
            for pairs in _find_close_pairs(
                fingerprints[rows], sides[rows], sizes, max_distance
            ):
                roots = union_find(roots, node_index[rows[pairs]])
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _iter_candidate_groups(
    batch: pa.RecordBatch, block_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices ordered by candidate group, along with the group sizes.

    Every close pair in a bucket shares at least one group. A bucket is grouped by each of the
    ``block_masks`` if that halves the number of comparisons; otherwise it forms a single group.
    """
    sizes = find_runs(
        *(batch[name].to_numpy() for name in ("variant", "wildcard", "tile"))
    )[1]
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    hot_rows = np.flatnonzero(sizes[bucket_ids] > _SMALL_BUCKET_ROWS)
    fingerprints, wildcards = (
        batch[name].to_numpy()[hot_rows] for name in ("fingerprint", "wildcard")
    )
    groupings, pair_counts = [], np.zeros(len(sizes))
    for block_keys in (fingerprints & masks[wildcards] for masks in block_masks):
        order = np.lexsort((block_keys, bucket_ids[hot_rows]))
        rows = hot_rows[order]
        starts, group_sizes = find_runs(bucket_ids[rows], block_keys[order])
        groupings.append((rows, group_sizes, bucket_ids[rows[starts]]))
        pair_counts += np.bincount(bucket_ids[rows[starts]], group_sizes**2, len(sizes))

    is_split = (sizes > _SMALL_BUCKET_ROWS) & (2 * pair_counts < sizes**2)
    yield np.flatnonzero(~is_split[bucket_ids]), sizes[~is_split]
    for rows, group_sizes, buckets in groupings:
        yield rows[is_split[bucket_ids[rows]]], group_sizes[is_split[buckets]]


def _find_close_pairs(
    fingerprints: np.ndarray, sides: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs whose fingerprints are within Hamming distance ``max_distance``.

    Each row is compared with the rows on later sides of its group. The comparison is vectorized
    across rows, advancing one candidate per row in each iteration.
    """
    fingerprints = fingerprints.view(np.uint64)
    group_end = np.repeat(np.cumsum(sizes), sizes)
    starts, side_sizes = find_runs(group_end, sides)
    pairs = np.stack(
        [np.arange(len(fingerprints)), np.repeat(starts + side_sizes, side_sizes)]
    )
    while (pairs := pairs.compress(pairs[1] < group_end[pairs[0]], axis=1)).size:
        is_close = (
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
            <= max_distance
        )
        if is_close.any():
            yield pairs.compress(is_close, axis=1)
        pairs[1] += 1
