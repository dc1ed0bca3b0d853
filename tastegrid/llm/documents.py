"""Shared helpers for the corpus operators: input columns, word splitting and text batching."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tastegrid.functions.batches import Batches, find_runs

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing invalid UTF-8 with U+FFFD so tasks can decode it."""
    return docs.select(doc_id(), make_valid_utf8(text()).alias("text"))


def document_key() -> Column:
    """Return a ``key`` for joining results to documents, even with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text()).alias("hash")).alias("key")


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def split_batches_by_bytes(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Batches:
    """Yield slices with at most ``max_bytes`` in ``column``, excluding each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, n_rows in zip(*find_runs(end_offsets // max_bytes)):
            yield batch.slice(start, n_rows)
            # Otherwise Arrow retains the batch's working memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    Attributes:
        distinct: The distinct words.
        codes: The index into ``distinct`` of each word occurrence, in text order.
        counts: The number of words in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by text, given one value per word occurrence."""
        return np.bincount(self.owners(), values, len(self.counts)).astype(float)
