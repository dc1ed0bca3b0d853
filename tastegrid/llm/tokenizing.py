"""Document tokenization with a tokenizer in the JSON format of the ``tokenizers`` library."""

import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastegrid.functions.batches import Batches, indices_within_groups
from tastegrid.llm.documents import Words, split_batches_by_bytes, select_utf8_texts

# Bytes of text that a task encodes per batch, and the number of strings per tokenizer call.
_BATCH_BYTES, _CALL_STRINGS = 8 << 20, 256
# Size limit of each worker's cache of words and their token ids.
_CACHE_BYTES = 64 << 20
# A tokenizer ignores whitespace if it encodes this text the same way whole and word by word.
_WHITESPACE_PROBE = " It's 1  2\tdays,\n\n. old\r\x0b\x0cnow "
# Most words are ASCII letters with optional trailing punctuation. If the probes show that the
# tokenizer lowercases the letters and splits off the punctuation, they can go straight to its model.
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,:;!?]*)")
_PLAIN_WORD_PROBES = [
    string.ascii_letters,
    "A",
    "I.",
    "mixedCase,",
    "WHAT?!:;",
    "s...",
    "ab" * 300,
]

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class BatchEncoder:
    """Encodes batches of texts, caching token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._by_word = self._call([_WHITESPACE_PROBE]) == [
            list(chain(*self._call(_WHITESPACE_PROBE.split())))
        ]
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._has_shortcut = not any(
            _PLAIN_WORD.fullmatch(f"a{content}") for content in added_tokens
        )
        self._has_shortcut &= self._call(_PLAIN_WORD_PROBES) == list(
            map(self._shortcut, _PLAIN_WORD_PROBES)
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            ids = pa.array(self._call(texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words = Words.of(texts)
        ids = self._recall(words.distinct.cast(pa.string())).take(words.codes)
        ends = ids.offsets.to_numpy()[np.cumsum(words.counts)]
        return ids.flatten().to_numpy(), np.diff(ends, prepend=0)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to be in the older half.
        """
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Building the hash table on the batch and probing with the cache is faster than the reverse.
        hits = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[hits.drop_null()] = np.flatnonzero(hits.is_valid())
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(misses)])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False)
        fast_ids = (
            list(map(self._shortcut, strings))
            if self._has_shortcut
            else [None] * len(strings)
        )
        fallback_ids = iter(
            self._call([word for word, ids in zip(strings, fast_ids) if ids is None])
        )
        return pa.array(
            [next(fallback_ids) if ids is None else ids for ids in fast_ids],
            _TOKEN_IDS_TYPE,
        )

    def _shortcut(self, word: str) -> list[int] | None:
        """Encode a plain word at a third of the full tokenizer's cost; return None for other words."""
        if not (parts := _PLAIN_WORD.fullmatch(word)):
            return None
        tokens = self._tokenize(parts[1].lower())
        return [
            token.id
            for token in (tokens + self._tokenize(parts[2]) if parts[2] else tokens)
        ]

    def _call(self, texts: list[str]) -> list[list[int]]:
        batches = (
            texts[i : i + _CALL_STRINGS] for i in range(0, len(texts), _CALL_STRINGS)
        )
        encode = self._tokenizer.encode_batch_fast
        return [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of up to ``window`` tokens.

    A null or empty text yields one chunk containing only ``eos_id``. The tokenizer file is read on
    the driver and broadcast to the executors.

    Returns:
        One row per chunk: ``doc_id``, the chunk's ``start`` and ``length``, the document's total
        token count ``doc_tokens``, and the ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(batches: Batches) -> Batches:
        # Workers keep broadcast values between tasks, so the encoder's cache is reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = BatchEncoder(
                broadcast_state.value["definition"]
            )
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ids, counts = broadcast_state.value["encoder"].encode(batch["text"])
            ids, counts = (
                np.insert(ids, np.cumsum(counts), eos_id).astype("<u4"),
                counts + 1,
            )
            n_chunks = (counts + window - 1) // window
            doc_idx = np.repeat(np.arange(len(counts)), n_chunks)
            starts = indices_within_groups(n_chunks) * window
            lengths = np.minimum(counts[doc_idx] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": counts[doc_idx],
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    return select_utf8_texts(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)
