"""Tests for language identification: held-out accuracy and low-confidence rejection."""

import random
import zlib

import pytest

from tastegrid.llm import jobs
from tastegrid.llm.language import fit_dictionaries, identify_languages
from tastegrid.settings import BROADCAST_BYTES, configured
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_rows,
    write_data_folder,
)
from tests.support.compare import assert_same_rows


def generate_text(lang, seed):
    """Generate text in a synthetic language with a 300-word vocabulary."""
    return " ".join(random.Random(seed).choices(prose(lang, 300).split(), k=200))


LABELLED_DOCS = [
    (n, generate_text(lang, n), lang) for n, lang in enumerate(["aa", "bb"] * 20)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_language_of_held_out_documents(spark, supplied_corpus):
    labels = {row[0]: row[2] for row in read_rows(supplied_corpus)}
    predictions = jobs.predicted_languages(spark, supplied_corpus).collect()
    assert sorted(row[:2] for row in predictions) == [
        (n, is_held_out(n)) for n in sorted(labels)
    ]
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.lang_accepted == "und" for row in held_out) <= 0.03 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if is_held_out(n) else lang) for n, text, lang in LABELLED_DOCS
    ]
    predictions_df = jobs.predicted_languages(
        spark, write_data_folder(documents(spark, rows), tmp_path)
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(n, lang) for n, _, lang in LABELLED_DOCS],
    )


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, empty_corpus):
    predictions = jobs.predicted_languages(spark, odd_corpus).collect()
    letter_flags = [
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in edge_case_rows()
    ]
    expected = [
        (doc_id, "aa" if has_letter else "und") for doc_id, has_letter in letter_flags
    ]
    assert_same_rows([(row.doc_id, row.lang_pred) for row in predictions], expected)
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in predictions)
    assert jobs.predicted_languages(spark, empty_corpus).isEmpty()


def test_rejects_low_margins_and_ties(spark):
    dictionaries = fit_dictionaries(documents(spark, LABELLED_DOCS))
    texts = [generate_text("bb", 99), generate_text("cc", 98), "12 + 3"]
    docs_df = documents(spark, enumerate(texts))
    predictions = identify_languages(docs_df, dictionaries).orderBy("doc_id").collect()
    assert [row.language for row in predictions] == ["bb", "und", "und"]
    assert predictions[1].nearest in dictionaries

    identical_dicts = {"second": dictionaries["bb"], "first": dictionaries["bb"]}
    assert identify_languages(docs_df, identical_dicts).orderBy("doc_id").first() == (
        0,
        "second",
        0.0,
        "und",
    )
    assert {row.nearest for row in identify_languages(docs_df, {}).collect()} == {"und"}


def test_dictionaries_are_bounded_and_invariant_to_duplicates_and_partitioning(spark):
    dictionaries = fit_dictionaries(documents(spark, LABELLED_DOCS), passages=16)
    assert all(
        1000 < len(content.decode()) <= 16 * 129 + 1
        for content in dictionaries.values()
    )
    duplicated_df = documents(
        spark, LABELLED_DOCS + LABELLED_DOCS[1:2] * 200
    ).repartition(7)
    assert (
        list(fit_dictionaries(duplicated_df, 16).items())
        == sorted(dictionaries.items())[::-1]
    )
    with configured(spark, {BROADCAST_BYTES: 100}), pytest.raises(
        ValueError, match="fewer"
    ):
        fit_dictionaries(duplicated_df)
