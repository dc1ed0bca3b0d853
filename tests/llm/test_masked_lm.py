"""Tests for the masked language model: pseudo-log-likelihood scores and bidirectional context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import jobs, masked_lm, window_network
from tastegrid.llm.documents import Words
from tastegrid.llm.masked_lm import MaskedLmParams, fit_masked_lm, score_documents
from tastegrid.llm.window_network import WindowNetwork
from tests.llm.corpus import documents, read_rows, split_words
from tests.support.compare import assert_same_rows

SMALL_PARAMS = MaskedLmParams(
    radius=1, mask_every=2, waves=2, shard_windows=3000, batch_windows=32, rate=0.5
)


def bracketed(seed):
    """Generate word triples in which the middle word is determined by both of its neighbours."""
    rng = random.Random(seed)
    pairs = [(rng.choice("abc"), rng.choice("xyz")) for _ in range(40)]
    return (
        " ".join(f"{left} {left}{right} {right}" for left, right in pairs)
        + f" rare{seed}"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, bracketed(n)) for n in range(280)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_masked_lm(corpus, SMALL_PARAMS)


def middle_word_probabilities(model, texts):
    return np.exp(model.log_probabilities(Words.of(pa.array(texts)))[1::3])


def test_prediction_uses_left_and_right_context(model):
    both, only_left, only_right = middle_word_probabilities(
        model, ["a ax x", "a ax y", "b ax x"]
    )
    assert both > 0.6 and max(only_left, only_right) < 0.2


def test_probabilities_sum_to_one_over_corpus_words(model):
    words = {word for n in range(280) for word in bracketed(n).split()}
    total = middle_word_probabilities(
        model, [f"x {word} rare3" for word in words]
    ).sum()
    assert total == pytest.approx(1, abs=1e-5)


def test_scores_match_brute_force(spark, model):
    vocabulary = model.vocabulary
    network = model.network
    vocab_words = vocabulary.words.to_pylist()

    def brute_force_score(text):
        words, total = split_words(text), 0.0
        word_ids = [
            vocab_words.index(word) if word in vocab_words else len(vocab_words)
            for word in words
        ]
        id_word_pairs = zip(vocabulary.inputs[word_ids], words)
        inputs = [
            0,
            *(input_id or 1 + word.encode()[-1] for input_id, word in id_word_pairs),
            0,
        ]
        for i, word_id in enumerate(word_ids):
            context = np.append(
                network.embeddings[inputs[i]], network.embeddings[inputs[i + 2]]
            )
            hidden = np.tanh(context @ network.hidden_weights + network.hidden_bias)
            exp_logits = np.exp(
                (hidden @ network.class_weights + network.class_bias).astype(float)
            )
            total += math.log(
                exp_logits[vocabulary.classes[word_id]] / exp_logits.sum()
            )
            total += vocabulary.log_shares[word_id]
        return (
            len(word_ids),
            total,
            math.exp(-total / len(word_ids)) if word_ids else None,
        )

    texts = [bracketed(999), "a", None, "", "unseen words a ax\nx", " "]
    scores_df = score_documents(documents(spark, enumerate(texts)).coalesce(1), model)
    assert_same_rows(
        scores_df, [(n, *brute_force_score(text)) for n, text in enumerate(texts)], 1e-4
    )


def test_fit_is_invariant_to_partitioning_and_aggregation_fan_in(
    corpus, model, monkeypatch
):
    monkeypatch.setattr(masked_lm, "_FAN_IN", 2)
    refitted = fit_masked_lm(corpus.repartition(7), SMALL_PARAMS)
    assert refitted.network.flat() == pytest.approx(model.network.flat(), abs=1e-3)


def test_training_masks_every_word_of_every_distinct_text(spark, monkeypatch):
    example_counts = []
    original_average = masked_lm._average

    def spy_average(networks_df, n_shards):
        example_counts.extend(row.n for row in networks_df.select("n").collect())
        return original_average(networks_df, n_shards)

    monkeypatch.setattr(masked_lm, "_average", spy_average)
    texts = [*map(bracketed, range(9)), "a", "", None]
    fit_masked_lm(documents(spark, enumerate(2 * texts)))
    assert sum(example_counts) == sum(len(split_words(text)) for text in texts)


def test_sgd_step_matches_numerical_gradient(monkeypatch):
    monkeypatch.setattr(window_network, "_EMBEDDING_BOOST", 1)
    rng = np.random.default_rng(0)
    template = WindowNetwork.initial(5, 2, 3, 4, np.ones(3) / 3, 0)
    weights = rng.normal(size=len(template.flat()))
    contexts = rng.integers(0, 5, (9, 2))
    classes = rng.integers(0, 3, 9)

    def objective(flat_weights):
        return (
            template.with_weights(flat_weights)
            .log_probabilities(contexts, classes)
            .mean()
        )

    deltas = 1e-6 * np.eye(len(weights))
    gradient = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in deltas
    ]
    network = template.with_weights(weights)
    network.descend(contexts, classes, 1.0)
    assert network.flat() - weights == pytest.approx(gradient, abs=1e-6)


def test_out_of_vocabulary_words_are_scored_by_frequency(spark, corpus):
    fitted = fit_masked_lm(corpus, MaskedLmParams(vocabulary=6, epochs=0))
    assert fitted.vocabulary.words.to_pylist() == list("abcxyz")

    counts = Counter(word for n in range(280) for word in bracketed(n).split())
    texts = [*counts, "unseen"]
    scores = score_documents(documents(spark, enumerate(texts)), fitted).collect()
    word_probs = {
        texts[row.doc_id]: math.exp(row.pseudo_log_likelihood) for row in scores
    }
    assert sum(word_probs[word] for word in counts) == pytest.approx(1, abs=1e-5)
    oov_counts = {word: n for word, n in counts.items() if len(word) > 1}
    assert {
        word: word_probs[word] / word_probs["unseen"] for word in oov_counts
    } == pytest.approx(oov_counts, rel=1e-5)

    text = "ax a ax by rare1"
    unadjusted_score = fitted.log_probabilities(Words.of(pa.array([text]))).sum()
    expected = unadjusted_score + 2 * math.log(counts["ax"]) + math.log(counts["by"])
    scores = score_documents(documents(spark, [(None, text)] * 2), fitted).collect()
    assert [row.pseudo_log_likelihood for row in scores] == pytest.approx(
        [expected] * 2
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark, supplied_corpus):
    rows = [row[:2] for row in read_rows(supplied_corpus)]
    fitted = fit_masked_lm(documents(spark, rows[100:]))
    held_out = [words for _, text in rows[:100] if len(words := text.split()) >= 200]

    def score_texts(texts):
        words = Words.of(pa.array(map(" ".join, texts)))
        return words.sum_per_text(fitted.log_probabilities(words))

    shuffled = [random.Random(0).sample(words, len(words)) for words in held_out]
    assert np.mean(score_texts(held_out) > score_texts(shuffled)) > 0.8


def test_job_scores_every_word_of_every_row(spark, any_corpus):
    scores = jobs.masked_lm_scores(spark, any_corpus).collect()
    expected = [(row[0], len(split_words(row[1]))) for row in read_rows(any_corpus)]
    assert_same_rows([row[:2] for row in scores], expected)
    assert all(
        1 < row[3] < math.inf if row.n_tokens else row[2:] == (0, None)
        for row in scores
    )
