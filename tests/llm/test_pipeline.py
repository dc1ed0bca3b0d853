"""Tests that every pipeline stage takes effect and clean documents pass through unchanged."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tastegrid.sources.storage import ScratchTable
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.llm.test_packing import sequence_lengths, load_tokenizer


def collect_pieces(sequences_df):
    return sequences_df.selectExpr("sequence_id", "inline(pieces)").collect()


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: prose(n, 900 if n == 0 else 80) for n in range(30)}
    # Synthetic low-quality texts, exact and near duplicates, and a duplicated passage.
    dirty_texts = {
        30: "too short",
        31: prose(31).replace(" ", "$$$ "),
        32: clean_texts[1],
        33: f"{clean_texts[0]} extra",
        34: f"{prose(34, 200)}\n{clean_texts[2]}",
    }
    rows = [
        (n, text, "aa", "cab"[n % 3]) for n, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(ScratchTable(stage(spark, stage_dfs[-1], "")).rows)
    filtered, deduped, span_deduped, mixed = (df.collect() for df in stage_dfs[1:-1])
    pieces = collect_pieces(stage_dfs[-1])

    assert sorted(row.doc_id for row in filtered) == [*clean_texts, 32, 33, 34]
    assert sorted(row.doc_id for row in deduped) == [*clean_texts, 34]
    assert {row.doc_id: row.text for row in span_deduped} == clean_texts | {
        34: f"{prose(34, 200)}\n"
    }
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    sample_counts = Counter(row.doc_id for row in mixed)
    assert all(row in span_deduped for row in mixed)
    # Sources a and b are capped at twice their size, so c's target is 1,530 of its 1,620 words.
    assert {sample_counts[n] for n in clean_texts if n % 3} == {2}
    assert {sample_counts[n] for n in clean_texts if not n % 3} == {0, 1}
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0) == sample_counts
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_end_to_end_run_produces_contiguous_sequences(spark, request, corpus):
    pieces = collect_pieces(corpus_pipeline.run(spark, request.getfixturevalue(corpus)))
    assert bool(pieces) == (corpus == "odd_corpus")
    assert all(length <= 2048 for length in sequence_lengths(pieces))


def test_sequences_contain_every_token_of_every_document(spark):
    texts = {
        n: prose(n, n_words)
        for n, n_words in enumerate([5000, 900, 900, 700, 300, 80, 1])
    }
    docs_df, pieces = documents(spark, texts.items()), []
    for sequence in corpus_pipeline.pack_sequences(spark, docs_df, "").collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert sequence.n_tokens == sum(piece.length for piece in sequence.pieces)
        assert ids[sequence.n_tokens :] == [0] * (2048 - sequence.n_tokens)
        pieces += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    for doc_id, text in texts.items():
        tokens = [
            token
            for piece_doc_id, _, ids in sorted(pieces)
            if piece_doc_id == doc_id
            for token in ids
        ]
        assert tokens == [
            *load_tokenizer().encode(text, add_special_tokens=False).ids,
            1,
        ]
