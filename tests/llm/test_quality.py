"""Tests for quality filtering: text statistics, the unsupervised label model and verdicts."""

from collections import Counter

import numpy as np
import pytest

from tastegrid.llm import jobs
from tastegrid.llm.quality import (
    QualityRule,
    assess_quality,
    drop_low_quality,
    fit_label_model,
)
from tastegrid.sources.storage import create_local_table
from tests.llm.corpus import documents, prose, read_rows, split_words
from tests.support.compare import assert_same_rows


def brute_force_quality(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_job_counts_match_brute_force(spark, any_corpus):
    verdicts = jobs.quality_verdicts(spark, any_corpus).collect()
    expected = [brute_force_quality(*row[:2]) for row in read_rows(any_corpus)]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert all(
        r.kept == (not r.base_failed and r.quality_probability >= 0.5) for r in verdicts
    )


def test_verdicts_match_held_out_labels(spark, supplied_corpus):
    labels = {row[0]: row[1] for row in read_rows(supplied_corpus, "labels")}
    verdicts = (
        jobs.quality_verdicts(spark, supplied_corpus)
        .filter("NOT base_failed")
        .collect()
    )
    for label in (0, 1):
        predictions = [row.kept for row in verdicts if labels.get(row.doc_id) == label]
        assert len(predictions) > 10 and np.mean(predictions) == pytest.approx(
            label, abs=0.02
        )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.6, 0.9])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.4, 0.7])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    votes_df = create_local_table(
        spark, [(1, row) for row in votes.tolist()], "n_words int, v array<int>"
    )
    model = fit_label_model(
        votes_df, [QualityRule(f"r{n}", f"v[{n}] < 0", f"v[{n}] > 0") for n in range(5)]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_tolerates_one_failed_rule_but_not_several(spark):
    # The last text is a synthetic low-quality document.
    texts = [*map(prose, range(60)), prose(60).upper(), prose(61).replace(" ", "### ")]
    verdicts_df = assess_quality(documents(spark, enumerate(texts)))
    assert_same_rows(
        verdicts_df.filter("NOT kept").select("doc_id", "base_failed"), [(61, False)]
    )


def test_filter_preserves_schema_and_matches_verdicts(spark, odd_corpus, any_size):
    docs_df = jobs.read_table(spark, odd_corpus, "documents")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"),
        assess_quality(docs_df).filter("kept").select("doc_id"),
    )
