"""Score document quality with heuristic rules whose accuracies are learned without labels.

This is weak supervision (Dawid and Skene, 1979; Ratner et al., 2016). Each rule is a labeling
function that votes good, votes bad or abstains. Expectation-maximization (EM) estimates the rules'
accuracies from their agreement across the corpus, and documents are filtered on their posterior
probability of being good. A single failed rule therefore need not reject a document, and
unreliable rules get less weight.

All per-document logic uses built-in Spark expressions. Fitting needs only the count of each vote
pattern, and there are at most ``3 ** len(rules)`` patterns.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from tastegrid.llm.documents import document_key, text, row_struct
from tastegrid.llm.text_measures import compute_text_metrics
from tastegrid.operators.skew import lookup
from tastegrid.sources.storage import cut_lineage

# Hard limits applied regardless of votes: minimum word count and maximum percentage of repeated words.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_MAX_RULES = 12
# Estimated size of one document key in a broadcast hash table.
_KEY_BYTES = 160
# Priors: the fraction of good documents, rule accuracy on good and on bad documents, and the prior
# strength as a pseudo-count of documents. Accuracy on bad documents is low because each rule
# detects only some kinds of low-quality text.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 20
_TOLERANCE, _MOST_ITERATIONS = 1e-10, 1000


class QualityRule(NamedTuple):
    """SQL predicates over the ``text_measures`` metrics. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain. All rules abstain on texts with no words."""
        when_clauses = f"WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1"
        return expr(f"CASE WHEN n_words = 0 THEN 0 {when_clauses} ELSE 0 END")


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule("marks", "n_marks > 0.1 * word_chars", "n_marks < 0.07 * word_chars"),
    QualityRule(
        "capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations > 0.1 * n_words",
        "n_exclamations < 0.02 * n_words",
    ),
    QualityRule(
        "function_words",
        "n_short_words < 0.1 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.4 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.75)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
)


class LabelModel(NamedTuple):
    """The fraction of good documents and each rule's accuracy on good and bad documents.

    Assumes votes are conditionally independent given the class and abstentions are uninformative.
    """

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and per-rule log-likelihood ratios for good and bad votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        logit, good_weights, bad_weights = self.log_odds()
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            logit += lit([bad_weight, 0.0, good_weight])[rule.vote() + 1]
        return 1 / (1 + exp(-logit))


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Estimate rule accuracies with EM from the votes on all documents in ``metrics_df``.

    A weak prior prevents label switching and fully determines the model when the input is empty.
    """
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be 1 to {_MAX_RULES} rules, got {len(rules)}")
    patterns = sorted(
        metrics_df.groupBy(*(rule.vote() for rule in rules)).count().collect()
    )
    table = np.array(patterns, dtype=float).reshape(-1, len(rules) + 1)
    voted_good = table[:, :-1] > 0
    voted_bad = table[:, :-1] < 0
    counts = table[:, -1]

    def smoothed_rate(successes, total, prior: float):
        return (successes + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)

    n_good, n_bad = np.zeros((2, len(counts)))
    for _ in range(_MOST_ITERATIONS):
        model = LabelModel(
            rules,
            smoothed_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD),
            smoothed_rate(
                n_good @ voted_good, n_good @ (voted_good | voted_bad), _PRIOR_ON_GOOD
            ),
            smoothed_rate(
                n_bad @ voted_bad, n_bad @ (voted_good | voted_bad), _PRIOR_ON_BAD
            ),
        )
        prior, good_weights, bad_weights = model.log_odds()
        expected_good = counts / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(
            [n_good, n_bad],
            [expected_good, counts - expected_good],
            _TOLERANCE,
            _TOLERANCE,
        ):
            break
        n_good = expected_good
        n_bad = counts - expected_good
    return model


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Compute metrics once per full text, fit the label model to the corpus and score each document.

    Duplicate rows all contribute to the fit. Null and empty texts have no words and are rejected.

    Returns:
        A DataFrame with ``doc_id``, the ``text_measures`` metrics, ``quality_probability``,
        ``base_failed`` (too few words or too many repeated words), and ``kept`` (not
        ``base_failed``, with a probability of at least ``min_probability``).
    """
    return (
        _score_quality(docs, rules, min_probability)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``."""
    rejected_keys = (
        _score_quality(docs, rules, min_probability)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    rows = docs.select(document_key(), row_struct())
    return lookup(
        rows, cut_lineage(rejected_keys), "key", "left_anti", _KEY_BYTES
    ).select("row.*")


def _score_quality(
    docs: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    metrics_df = cut_lineage(
        docs.select(document_key(), compute_text_metrics(text()).alias("counts"))
    )
    metrics_df = metrics_df.select("key", "counts.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    probability = fit_label_model(metrics_df, rules).probability()
    scored_df = metrics_df.withColumns(
        {"quality_probability": probability, "base_failed": base_failed}
    )
    meets_threshold = col("quality_probability") >= min_probability
    return scored_df.withColumn("kept", ~col("base_failed") & meets_threshold)
