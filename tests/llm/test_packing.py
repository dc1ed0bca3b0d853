"""Tests that sequence packing places every token exactly once with little padding."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm import jobs, tokenizing
from tastegrid.llm.pack_plan import (
    best_fit_decreasing,
    enumerate_full_combinations,
    drop_underfilled_sequences,
    nonnegative_least_squares,
    plan_sequences,
)
from tastegrid.llm.packing import assemble_sequences, pack_pieces
from tastegrid.llm.tokenizing import BatchEncoder, tokenize_and_chunk
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def load_tokenizer(name=jobs.PACKING_TOKENIZER):
    return Tokenizer.from_file(jobs.get_tokenizer_path(name))


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def assert_pieces_cover_documents(pieces, rows):
    """Assert that the pieces cover the token ids of each ``(doc_id, text)``, with no extras."""
    pieces_by_start = defaultdict(list)
    encode = load_tokenizer().encode
    for piece in pieces:
        pieces_by_start[piece.doc_id, piece.doc_tokens, piece.start].append(piece)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4"
        )
        start = 0
        while start < len(ids):
            candidates = pieces_by_start[doc_id, len(ids), start]
            matches = [
                p
                for p in candidates
                if p.ids_crc32 == zlib.crc32(ids[start : start + p.length])
            ]
            assert matches, f"no piece holds the ids of document {doc_id} from {start}"
            candidates.remove(matches[0])
            start += matches[0].length
        assert start == len(ids)
    assert not any(pieces_by_start.values())


def assert_tightly_packed(pieces):
    lengths = sequence_lengths(pieces)
    assert all(length <= 2048 for length in lengths)
    assert sum(lengths) >= 0.995 * 2048 * (len(lengths) - 1)


def test_job_packs_every_token_exactly_once(spark, any_corpus):
    pieces = jobs.packed_pieces(spark, any_corpus).collect()
    assert_pieces_cover_documents(pieces, read_rows(any_corpus))
    assert_tightly_packed(pieces)


def test_splits_pieces_just_over_half_the_window_to_fill_sequences(spark):
    rows = [(n % 50, prose(n % 4, 520)) for n in range(120)]
    pieces = jobs.pack_documents(documents(spark, rows)).collect()
    assert all(1024 < piece.doc_tokens < 1400 for piece in pieces)
    assert_pieces_cover_documents(pieces, rows)
    assert_tightly_packed(pieces)


def test_short_pieces_fill_sequences_without_splitting(spark):
    rows = [(n, "a b" if n % 2 else None) for n in range(4096)]
    pieces = jobs.pack_documents(documents(spark, rows)).collect()
    assert len(pieces) == len(rows) and sequence_lengths(pieces) == [2048] * 4


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 3000)
    tokenizer = load_tokenizer(name)
    encoder = BatchEncoder(tokenizer.to_str())
    texts = [(row[1] or "")[:2000] for row in edge_case_rows()] * 2
    for i in range(0, len(texts), 3):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[i : i + 3]
        ]
        ids, counts = encoder.encode(pa.array(texts[i : i + 3]))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_sequences_contain_piece_tokens_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, prose(n, 3 if n % 3 else n)) for n in range(90)])
    pieces_df = tokenize_and_chunk(
        docs_df, jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER), 1, window=100
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "'x' AS offset"),
        100,
        sizes=30,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]
        assert padding.tolist() == [7] * (100 - sequence.n_tokens)
    repacked_df = pack_pieces(pieces_df.repartition(5), 100, sizes=30)
    assert_same_rows(repacked_df, packed_df.select(*repacked_df.columns))


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(Exception, match="does not have 1 to 8 tokens"):
        pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), window=8
        )


def test_enumerates_each_full_combination_once():
    sizes = range(20, 0, -1)
    candidates = (
        c for depth in (1, 2, 3) for c in combinations_with_replacement(sizes, depth)
    )
    assert sorted(enumerate_full_combinations(20, 3, 20)) == sorted(
        c for c in candidates if sum(c) == 20
    )


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.random((60, 12))
    target = rng.normal(0.5, 1, 12)
    x = nonnegative_least_squares(vectors, target)
    neg_gradient = vectors @ (target - x @ vectors)
    assert x.min() >= 0 and neg_gradient.max() < 1e-8 and abs(x @ neg_gradient) < 1e-8


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24),
    st.sampled_from([1, 5, 256]),
    st.sampled_from([0, 0.01, 100]),
)
@settings(deadline=None)
def test_plan_has_one_slot_per_piece_and_bounded_padding(counts, sizes, max_padding):
    capacity = len(counts)
    plan = plan_sequences(np.array([0, *counts]), sizes)
    assert all(0 < sum(combination) <= capacity for combination in plan)
    pruned_plan, slot_counts = drop_underfilled_sequences(plan, capacity, max_padding)
    for combination, repeats in pruned_plan.items():
        for size in combination:
            slot_counts[size] += repeats
    assert [slot_counts[size + 1] for size in range(capacity)] == counts

    def count_padding(sequences):
        return sum(
            (capacity - sum(sizes)) * repeats for sizes, repeats in sequences.items()
        )

    budget = max_padding * sum(size * count for size, count in slot_counts.items())
    assert count_padding(pruned_plan) <= budget and (pruned_plan == plan) == (
        count_padding(plan) <= budget
    )


def test_plan_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([44, 30, 26], minlength=101) * 600
    assert plan_sequences(histogram) == {(44, 30, 26): 600}
    assert best_fit_decreasing(histogram).total() == 700
