"""Remove substrings that already occur in an earlier document, using a distributed suffix sort.

Documents are shuffled once into shards of bounded size, which exchange messages with suffix buckets:

1. Prefilter (``census``). Each shard samples its suffixes (see ``suffixes``) and sends a four-byte
   signature of each to its bucket, which returns the signatures found in multiple documents. Other
   suffixes cannot be part of a repeat. Signatures only prune candidates; no byte is removed on
   the basis of a hash.
2. Exchange. Each shard sorts and deduplicates its remaining suffixes and sends each bucket a
   front-coded run.
3. Merge. Each bucket merges its runs with LCP-aware loser trees (see ``suffix_merge``) into its
   partition of the suffix array, finds repeats from the longest common prefixes (LCPs), and
   returns them to the shards.

This is the string merge sort of Bingmann, Sanders and Schimek (2020) on a sparse suffix array.
Suffixes are bucketed by a prefix hash, since only those that share the prefix need to be ordered.

A passage that occurs in every document is sent to its bucket only once per shard. A common phrase
in many distinct contexts would still skew one bucket. The prefilter detects these hot phrases, and
each of their windows is partitioned separately by a hash of all its bytes.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.batches import find_runs
from tastegrid.llm.documents import doc_id, text, row_struct
from tastegrid.llm.suffix_merge import (
    as_byte_strings,
    common_prefix_lengths,
    front_decode,
    front_encode,
    merge_runs,
)
from tastegrid.llm.suffixes import (
    SuffixKeyLayout,
    Suffixes,
    TextBuffer,
    hash_rows,
    find_repeat_extents,
)
from tastegrid.settings import task_count

# Bytes of input text per suffix bucket. At this size, about 1% of signatures collide.
_BUCKET_BYTES = 3 << 20
# Number of suffix keys built per batch in the prefilter.
_KEY_BATCH_SIZE = 8192
# The last byte of a signature is a hash of the surrounding context. A phrase is hot once all of
# that byte's values occur, which takes about 1,500 distinct contexts.
_SURROUNDINGS = 256

_MESSAGE_SCHEMA = "shard int, bucket int, body binary"
_RUN_SCHEMA = "shard int, bucket int, common binary, tails binary, owners binary"
_DEDUP_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Find spans covered by ``min_bytes``-byte substrings that also occur under a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Repeats
    within one document, or among rows with the same id, are kept. Rows with a null id are excluded
    from matching: they are left unchanged and cause no removals from other rows.

    Args:
        docs: Input documents.
        min_bytes: Minimum repeat length, from 8 to 255 UTF-8 bytes.
        shard_bytes: Bytes of text a task processes at a time, unless a single document is larger.
            Larger shards send fewer, longer runs. A shard needs about 30 times its size in memory.

    Returns:
        A DataFrame with ``doc_id``, the maximal repeated ``spans`` as half-open byte ranges
        ``(start, end)``, and the ``kept`` bytes outside those spans (empty for a null text).
    """
    deduped = _deduplicate_spans(
        docs.select(doc_id(), text()), min_bytes, shard_bytes, whole_characters=False
    )
    return deduped.select("row.doc_id", "spans", "kept")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document.

    A multi-byte character that partially overlaps a span is removed entirely. Null texts stay null.
    """
    deduped = _deduplicate_spans(docs, min_bytes, shard_bytes, whole_characters=True)
    row = col("row").withField("text", col("kept").cast("string"))
    return deduped.select(row.alias("row")).select("row.*")


def _deduplicate_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if not 8 <= min_bytes <= 255:
        raise ValueError(f"min_bytes must be from 8 to 255, got {min_bytes}")
    n_bytes = docs.agg(F.sum(octet_length(text()))).first()[0] or 0
    n_tasks = task_count(docs.sparkSession)
    n_shards, n_buckets = (
        max(n_tasks, math.ceil(n_bytes / n)) for n in (shard_bytes, _BUCKET_BYTES)
    )
    plan = _PartitionPlan(SuffixKeyLayout(min_bytes), n_buckets)

    # Hashing the input partition id spreads identical rows across shards. Spark runs this shuffle
    # once and reuses it for every consumer.
    shard = pmod(xxhash64(doc_id(), text(), spark_partition_id()), lit(n_shards))
    rows = docs.select(
        shard.cast("int").alias("shard"),
        doc_id(),
        col("text").cast("string").cast("binary").alias("bytes"),
        row_struct().withField("text", lit("")).alias("row"),
    )
    shards = rows.groupBy("shard")
    signatures = shards.applyInArrow(
        lambda shard: _emit_signatures(plan, shard), _MESSAGE_SCHEMA
    )
    shared = signatures.groupBy("bucket").applyInArrow(
        _find_shared_signatures, _MESSAGE_SCHEMA
    )
    sorted_runs = shards.cogroup(shared.groupBy("shard")).applyInArrow(
        partial(_emit_sorted_runs, plan), _RUN_SCHEMA
    )
    repeats = sorted_runs.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeats_in_runs(plan, bucket), _MESSAGE_SCHEMA
    )
    replies = shared.withColumn("is_census", lit(True)).union(
        repeats.select("*", lit(False))
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)])
    dedup_shard = partial(
        _deduplicate_shard, plan, whole_characters, to_arrow_schema(schema)
    )
    return shards.cogroup(replies.groupBy("shard")).applyInArrow(dedup_shard, schema)


class _PartitionPlan(NamedTuple):
    layout: SuffixKeyLayout
    n_buckets: int

    def marks(self, rows: np.ndarray) -> np.ndarray:
        """Return a signature per row of bytes: bucket id, three hash bytes and a reserved low byte."""
        hashes = hash_rows(rows)
        return (hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFF00


class _SortedRun(NamedTuple):
    """Distinct keys sorted by bucket and key, each key's minimum doc id, and each suffix's key index."""

    buckets: np.ndarray
    keys: np.ndarray
    common: np.ndarray
    owners: np.ndarray
    key_of: np.ndarray


class _Shard:
    """The documents in one shard. The messages it emits are independent of row order."""

    def __init__(self, plan: _PartitionPlan, rows: pa.Table):
        self._plan = plan
        self.number = rows["shard"][0].as_py()
        self.texts = TextBuffer(
            *_unpack_binary(rows["bytes"].fill_null(b""), np.uint8), plan.layout
        )
        self.ids = rows["doc_id"].fill_null(0).to_numpy()
        sample = self.texts.sample()
        self.sample = sample.take(rows["doc_id"].is_valid().to_numpy()[sample.text])
        self.marks = plan.marks(self.texts.grams(self.sample))

    def contenders(self, census: pa.Table) -> tuple[Suffixes, _SortedRun, Suffixes]:
        """Return the candidate suffixes to send to buckets, their sorted run, and known duplicates."""
        replies, sizes = _unpack_binary(census["body"], np.uint32)
        shared = (
            np.repeat(census["bucket"].to_numpy(), sizes).astype(np.uint64) << 32
            | replies
        )
        matches = pc.index_in(self.marks, pa.array(shared - shared % _SURROUNDINGS))
        rows = np.flatnonzero(matches.is_valid())
        is_hot = shared[matches.drop_null()] % _SURROUNDINGS > 0

        regular_rows = rows[~is_hot]
        hot_suffixes = self.sample.take(rows[is_hot])
        is_duplicate = self.is_copy(
            hot_suffixes, self._sort(hot_suffixes, np.zeros_like(hot_suffixes.anchor))
        )
        windows = hot_suffixes.take(~is_duplicate).per_window(self._plan.layout.window)
        suffixes = Suffixes(*map(np.append, self.sample.take(regular_rows), windows))
        signatures = np.append(
            self.marks[regular_rows], self._plan.marks(self.texts.keys(windows))
        )
        return (
            suffixes,
            self._sort(suffixes, signatures >> 32),
            hot_suffixes.take(is_duplicate),
        )

    def is_copy(self, suffixes: Suffixes, run: _SortedRun) -> np.ndarray:
        """Return a mask of suffixes whose full key also occurs under a smaller doc id in this shard."""
        return self.ids[suffixes.text] > run.owners[run.key_of]

    def _sort(self, suffixes: Suffixes, buckets: np.ndarray) -> _SortedRun:
        keys = self.texts.keys(suffixes)
        order = np.lexsort((as_byte_strings(keys), buckets))
        keys, buckets = keys[order], buckets[order]
        lcp = common_prefix_lengths(keys)
        lcp[find_runs(buckets)[0]] = 0
        is_new = lcp < keys.shape[1]
        key_index = np.empty_like(order)
        key_index[order] = np.cumsum(is_new) - 1
        min_doc_ids = np.minimum.reduceat(
            self.ids[suffixes.text[order]], np.flatnonzero(is_new)
        )
        return _SortedRun(
            buckets[is_new], keys[is_new], lcp[is_new], min_doc_ids, key_index
        )


def _emit_signatures(plan: _PartitionPlan, rows: pa.Table) -> pa.Table:
    """Emit each distinct signature once, or twice if it occurs in multiple documents of the shard."""
    shard = _Shard(plan, rows)
    signatures = shard.marks.copy()
    for batch in (
        slice(i, i + _KEY_BATCH_SIZE)
        for i in range(0, len(signatures), _KEY_BATCH_SIZE)
    ):
        signatures[batch] |= hash_rows(shard.texts.keys(shard.sample.take(batch))) >> 56
    order = np.argsort(signatures)
    signatures, doc_ids = signatures[order], shard.ids[shard.sample.text[order]]
    starts = find_runs(signatures)[0]
    n_copies = 1 + (
        np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(doc_ids, starts)
    )
    signatures = np.repeat(signatures[starts], n_copies)
    starts, sizes = find_runs(signatures >> 32)
    return _build_messages(
        shard.number,
        signatures[starts] >> 32,
        body=_pack_binary(signatures.astype(np.uint32), sizes),
    )


def _find_shared_signatures(received: pa.Table) -> pa.Table:
    """Return each shard's shared signatures, with the last byte flagging hot phrases."""
    signatures, sizes = _unpack_binary(received["body"], np.uint32)
    order = np.argsort(signatures)
    starts, counts = find_runs(signatures[order] // _SURROUNDINGS)
    n_contexts = np.add.reduceat(np.diff(signatures[order], prepend=-1) != 0, starts)
    is_shared, is_hot = np.empty((2, len(signatures)), dtype=bool)
    is_shared[order] = np.repeat(counts > 1, counts)
    is_hot[order] = np.repeat(n_contexts == _SURROUNDINGS, counts)
    replies = signatures - signatures % _SURROUNDINGS + is_hot
    n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
    return _build_replies(received, _pack_binary(replies[is_shared], n_shared)).filter(
        n_shared > 0
    )


def _emit_sorted_runs(
    plan: _PartitionPlan, rows: pa.Table, census: pa.Table
) -> pa.Table:
    shard = _Shard(plan, rows)
    run = shard.contenders(census)[1]
    starts, sizes = find_runs(run.buckets)
    tail_sizes = np.add.reduceat(plan.layout.width - run.common, starts)
    tails = _pack_binary(front_encode(run.keys, run.common), tail_sizes).to_pylist()
    return _build_messages(
        shard.number,
        run.buckets[starts],
        common=_pack_binary(run.common.astype(np.uint16), sizes),
        tails=pa.array(map(zstandard.ZstdCompressor(1).compress, tails), pa.binary()),
        owners=_pack_binary(run.owners, sizes),
    )


def _find_repeats_in_runs(plan: _PartitionPlan, received: pa.Table) -> pa.Table:
    """Merge a bucket's sorted runs and return each suffix's repeat extents in the order received."""
    lcp, sizes = _unpack_binary(received["common"], np.uint16)
    tails = b"".join(
        map(zstandard.ZstdDecompressor().decompress, received["tails"].to_numpy())
    )
    keys = front_decode(np.frombuffer(tails, np.uint8), lcp, plan.layout.width)
    order, lcp = merge_runs(keys, lcp, sizes)
    min_doc_ids = _unpack_binary(received["owners"], np.int64)[0][order]
    extents = np.empty((len(keys), 2), dtype=np.uint8)
    extents[order] = find_repeat_extents(keys[order], lcp, min_doc_ids, plan.layout)
    return _build_replies(received, _pack_binary(extents, 2 * sizes))


def _deduplicate_shard(
    plan: _PartitionPlan,
    whole_characters: bool,
    schema: pa.Schema,
    rows: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Remove a shard's repeated spans using the bucket replies.

    The sorted run is recomputed because that is cheaper than persisting it.
    """
    shard = _Shard(plan, rows)
    suffixes, run, duplicates = shard.contenders(answers.filter(answers["is_census"]))
    merge_replies = answers.filter(pc.invert(answers["is_census"])).sort_by("bucket")
    extents = _unpack_binary(merge_replies["body"], np.uint8)[0].reshape(
        len(run.keys), 2
    )[run.key_of]
    extents = np.where(
        shard.is_copy(suffixes, run), [suffixes.before, suffixes.after], extents.T
    )
    repeats = Suffixes(
        *map(np.append, (suffixes.anchor, suffixes.text, *extents), duplicates)
    )
    spans = _merge_repeats_into_spans(shard.texts, repeats.take(repeats.after > 0))
    kept_bytes = map(
        partial(_remove_spans, whole_characters), rows["bytes"].to_pylist(), spans
    )
    return pa.table(
        {"row": rows["row"], "spans": spans, "kept": list(kept_bytes)}, schema
    )


def _merge_repeats_into_spans(
    texts: TextBuffer, repeats: Suffixes
) -> list[list[tuple[int, int]]]:
    """Merge overlapping and adjacent repeats into maximal spans for each text."""
    repeats = repeats.take(np.argsort(repeats.anchor - repeats.before))
    starts = repeats.anchor - repeats.before
    ends = np.maximum.accumulate(repeats.anchor + repeats.after)
    is_span_start = (starts > np.roll(ends, 1)) | (
        np.diff(repeats.text, prepend=-1) > 0
    )
    text_indices = repeats.text[is_span_start]
    merged = (
        np.stack([starts[is_span_start], ends[np.roll(is_span_start, -1)]])
        - texts.bounds[text_indices]
    )
    spans = [[] for _ in texts.bounds[1:]]
    for text_index, start, end in zip(text_indices.tolist(), *merged.tolist()):
        spans[text_index].append((start, end))
    return spans


def _remove_spans(
    whole_characters: bool, data: bytes | None, spans: list[tuple[int, int]]
):
    if not spans:
        return data
    starts, ends = zip(*spans)
    parts = (data[end:start] for end, start in zip((0, *ends), (*starts, len(data))))
    if whole_characters:
        parts = (part.decode(errors="ignore").encode() for part in parts)
    return b"".join(parts)


def _build_messages(shard: int, buckets: np.ndarray, **columns: pa.Array) -> pa.Table:
    buckets = buckets.astype(np.int32)
    return pa.table(
        {"shard": np.full_like(buckets, shard), "bucket": buckets, **columns}
    )


def _build_replies(received: pa.Table, body: pa.Array) -> pa.Table:
    return received.select(["shard", "bucket"]).append_column("body", body)


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive slices of ``values``, of the given ``sizes``, as one binary value each."""
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into the values and sizes passed to :func:`_pack_binary`."""
    values = np.frombuffer(b"".join(column.to_numpy()), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )
