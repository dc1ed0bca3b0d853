"""Test token counts against an independent unigram tokenizer and exhaustive segmentation."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tastegrid.llm import jobs, token_counts
from tastegrid.llm.token_counts import (
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
    load_vocabulary,
)
from tests.llm.corpus import documents, prose, read_rows, split_words
from tests.support.compare import assert_same_rows

PIECE_SCORES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.7,
    "ba": -4.9,
    "bab": -5.3,
    "aabb": -1.1,
    "▁": -1.0,
}


def segmentations(word):
    """Yield the score and token count of every possible segmentation of a word."""
    if not word:
        yield 0.0, 0
    for piece in filter(word.startswith, PIECE_SCORES):
        for score, count in segmentations(word[len(piece) :]):
            yield score + PIECE_SCORES[piece], count + 1


@given(st.lists(st.text("ab", max_size=9), max_size=12))
def test_trie_stores_best_score_once_per_prefix(words):
    trie = PrefixTrie(UnigramVocabulary(PIECE_SCORES))
    for word in words:
        node, candidates = trie.insert(word), list(segmentations(word))
        assert trie.scores[node] == pytest.approx(max(candidates)[0])
        assert trie.counts[node] in [
            n for score, n in candidates if math.isclose(score, max(candidates)[0])
        ]
    prefixes = {word[: end + 1] for word in words for end in range(len(word))}
    assert len(trie.scores) == 1 + len(prefixes)


@pytest.mark.parametrize(("byte_fallback", "expected"), [(False, 3), (True, 7)])
def test_unknown_characters_count_as_one_token_or_as_bytes(byte_fallback, expected):
    trie = PrefixTrie(UnigramVocabulary(PIECE_SCORES, byte_fallback))
    assert trie.counts[trie.insert("éab😀")] == expected


def test_job_matches_reference_unigram_tokenizer(spark, any_corpus):
    vocabulary = load_vocabulary(jobs.get_tokenizer_path(jobs.COUNTING_VOCABULARY))
    assert vocabulary.byte_fallback
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    byte_tokens = [(f"<0x{byte:02X}>", -1.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", -1.0), *byte_tokens, *vocabulary.scores.items()], 0, True
    )
    texts = [(row[0], split_words(row[1])) for row in read_rows(any_corpus)]
    expected = [
        (doc_id, len(words), sum(len(model.tokenize(f"▁{word}")) for word in words))
        for doc_id, words in texts
    ]
    assert_same_rows(
        jobs.unigram_token_counts(spark, any_corpus).drop("log_probability"), expected
    )


def test_trie_reset_does_not_change_counts(spark, monkeypatch):
    docs_df = documents(spark, [(n, prose(n, 30, "ab")) for n in range(30)])
    expected = count_tokens(docs_df, UnigramVocabulary(PIECE_SCORES)).collect()
    monkeypatch.setattr(token_counts, "_BATCH_BYTES", 300)
    monkeypatch.setattr(token_counts, "_TRIE_NODES", 50)
    assert_same_rows(count_tokens(docs_df, UnigramVocabulary(PIECE_SCORES)), expected)


@pytest.mark.parametrize("depth", [1, 3, 50])
def test_bounded_trie_matches_unbounded_trie_on_long_words(monkeypatch, depth):
    pieces = {"a": -2.0, "b": -2.5, "ab": -3.0, "bab": -3.5, "aabba": -4.0}
    vocabulary = UnigramVocabulary(pieces, True)
    rng = random.Random(depth)
    words = [
        "".join(rng.choices("aaabbbé", k=length)) for length in (*range(60), 5000, 5001)
    ]
    monkeypatch.setattr(token_counts, "_DEPTH", 10**6)
    expected_results = list(map(PrefixTrie(vocabulary).measure, words))

    monkeypatch.setattr(token_counts, "_DEPTH", depth)
    monkeypatch.setattr(token_counts, "_TRIE_NODES", 100)
    trie = PrefixTrie(vocabulary)
    for word, expected in zip(words, expected_results):
        assert trie.measure(word) == expected
        assert len(trie.scores) <= 105 + 2 * depth
