"""Test substring deduplication against a brute-force index of all byte windows."""

import hashlib
import random
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import jobs, suffix_dedup, suffix_merge
from tastegrid.llm.suffix_dedup import find_repeated_spans, remove_repeated_passages
from tastegrid.llm.suffix_merge import (
    common_prefix_lengths,
    front_decode,
    front_encode,
    merge_runs,
)
from tastegrid.llm.suffixes import SuffixKeyLayout, TextBuffer
from tests.llm.corpus import documents, prose, read_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.session import get_physical_plan


def brute_force_dedup(rows, length=50):
    """Yield the document ID, duplicate spans and retained bytes for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in texts:
        keep_mask = bytearray(b"\1" * len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + length]] < doc_id
            ):
                keep_mask[offset : offset + length] = bytes(length)
        yield doc_id, [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


def make_sorted_runs(seed, sizes, alphabet_size, width=12):
    rng = np.random.default_rng(seed)
    runs = [
        sorted(rng.choice([0, 255, 7][:alphabet_size], (size, width)).tolist())
        for size in sizes
    ]
    runs = [np.array(run, dtype=np.uint8).reshape(-1, width) for run in runs]
    return np.vstack(runs), np.concatenate([common_prefix_lengths(run) for run in runs])


@given(
    st.integers(0, 99),
    st.lists(st.integers(0, 90), min_size=1, max_size=80),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=60)
def test_front_coded_runs_merge_into_one_sorted_run(seed, sizes, alphabet_size):
    rows, lcp = make_sorted_runs(seed, [1, *sizes], alphabet_size)
    encoded = front_encode(rows, lcp)
    assert len(encoded) == rows.size - lcp.sum()
    assert (front_decode(encoded, lcp, rows.shape[1]) == rows).all()
    order, merged_lcp = merge_runs(rows, lcp, np.array([1, *sizes]))
    assert sorted(order) == list(range(len(rows)))
    assert rows[order].tolist() == sorted(rows.tolist())
    assert (merged_lcp == common_prefix_lengths(rows[order])).all()


def test_merge_skips_known_common_prefixes(monkeypatch):
    suffixes, _ = make_sorted_runs(0, [12] * 8, 3)
    rows = np.hstack([np.ones((len(suffixes), 200), dtype=np.uint8), suffixes])
    lcp = np.concatenate([common_prefix_lengths(run) for run in np.split(rows, 8)])
    original_compare = suffix_merge._LoserTreeForest._compare
    matched_lengths = []

    def compare_spy(forest, a, b, known_lcp):
        result = original_compare(forest, a, b, known_lcp)
        matched_lengths.extend(result[0] - known_lcp)
        return result

    monkeypatch.setattr(suffix_merge._LoserTreeForest, "_compare", compare_spy)
    merged_lcp = merge_runs(rows, lcp, np.full(8, 12))[1]
    assert sum(matched_lengths) == merged_lcp.sum() - lcp.sum()


@pytest.mark.parametrize("window", [8, 21, 50, 255])
def test_sampled_suffixes_cover_every_window_exactly_once(window):
    sizes = np.array([0, 7, 300, 0, window, 130_000, window - 1])
    data = np.random.default_rng(0).integers(0, 3, sizes.sum(), dtype=np.uint8)
    texts = TextBuffer(data, sizes, SuffixKeyLayout(window))
    window_starts = [
        np.arange(start, end - window + 1)
        for start, end in zip(texts.bounds, texts.bounds[1:])
    ]
    assert (
        texts.sample().per_window(window).anchor.tolist()
        == np.concatenate(window_starts).tolist()
    )


def test_job_matches_brute_force(spark, any_corpus):
    expected = []
    for doc_id, spans, retained in brute_force_dedup(read_rows(any_corpus)):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained)
        expected.append(
            (
                doc_id,
                len(retained) + n_removed,
                n_removed,
                len(spans),
                digest.hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_spans(spark, any_corpus), expected)


@pytest.mark.parametrize("length", [8, 13, 50])
def test_overlapping_and_periodic_repeats_match_brute_force(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab\0é", k=rng.randint(1, length))) for _ in range(12)]
    parts += ["a" * length, "ab" * length]
    rows = [
        (rng.randrange(150), "".join(rng.choices(parts, k=n % 9))) for n in range(200)
    ]
    spans_df = find_repeated_spans(
        documents(spark, rows), length, shard_bytes=25 * length
    )
    assert_same_rows(spans_df, brute_force_dedup(rows, length))


def docs_with_shared_phrase(count):
    phrase = prose(-1, 10, "xyz")
    return [(n, f"{prose(n, 5)} {phrase} {prose(n + count, 5)}") for n in range(count)]


def test_high_frequency_phrase_matches_brute_force(spark):
    rows = docs_with_shared_phrase(6000)
    rows += [(6000 + n, text) for n, text in rows[:2000]]
    assert_same_rows(
        find_repeated_spans(documents(spark, rows)), brute_force_dedup(rows)
    )


def test_high_frequency_phrase_does_not_skew_buckets():
    ids, texts = zip(*docs_with_shared_phrase(20_000))
    table = pa.table(
        {"shard": [0] * len(ids), "doc_id": ids, "bytes": list(map(str.encode, texts))}
    )
    plan = suffix_dedup._PartitionPlan(SuffixKeyLayout(50), 64)
    signatures = suffix_dedup._emit_signatures(plan, table)
    shared_signatures = pa.concat_tables(
        suffix_dedup._find_shared_signatures(signatures[n : n + 1]) for n in range(64)
    )
    sizes = list(
        map(
            len,
            suffix_dedup._emit_sorted_runs(plan, table, shared_signatures)[
                "owners"
            ].to_pylist(),
        )
    )
    assert max(sizes) < 2 * sum(sizes) / 64


def test_removal_respects_character_boundaries_and_preserves_columns(spark):
    passage = prose(1, 20)
    rows = [(1, f"é{passage}é"), (2, f"start ©{passage}è end"), (3, None), (4, passage)]
    expected = [rows[0], (2, "start  end"), (3, None), (4, "")]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(deduped_df, with_conflicting_columns(documents(spark, expected)))


def test_texts_are_scanned_once(spark, supplied_corpus):
    result_df = jobs.repeated_spans(spark, supplied_corpus)
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
