"""Token counting with a unigram vocabulary, memoized in a trie of pre-tokens.

A unigram tokenizer (Kudo, 2018) segments each pre-token into the pieces with the highest total
score. The best score up to a position depends only on the preceding characters, so each task
inserts its distinct pre-tokens into a trie and scores every shared prefix once. A word's terminal
node holds its token count; the segmentation itself is never materialized.
"""

import math
from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tastegrid.functions.batches import Batches
from tastegrid.llm.documents import Words, split_batches_by_bytes, select_utf8_texts

# SentencePiece's word-start marker, and the penalty it subtracts from the lowest piece score to
# score an unknown character.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

# Bytes of text that a task splits into words per batch.
_BATCH_BYTES = 8 << 20
# Once the trie exceeds this many nodes (about 100 MB), it is cleared before the next word.
_TRIE_NODES = 700_000
# Maximum cached prefix length, which bounds memory use on text without whitespace.
_DEPTH = 4096


class UnigramVocabulary(NamedTuple):
    """Log-probabilities by piece, and whether unknown characters fall back to byte tokens."""

    scores: Mapping[str, float]
    byte_fallback: bool = False


def load_vocabulary(path: str) -> UnigramVocabulary:
    """Load the non-special pieces from a SentencePiece model file.

    Unigram model scores are used as is. A BPE model stores ranks instead, which are converted to
    probabilities using Zipf's law. The resulting counts are those of a unigram tokenizer over the
    same pieces, a few percent lower than the actual BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = model.is_unknown, model.is_control, model.is_byte, model.is_unused
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    piece_scores = dict(zip(model.id_to_piece(ids), scores.tolist()))
    return UnigramVocabulary(piece_scores, any(map(model.is_byte, range(len(model)))))


class PrefixTrie:
    """Trie caching the ``scores`` and token ``counts`` of each word prefix's best segmentation."""

    def __init__(self, vocabulary: UnigramVocabulary):
        pieces, self._byte_fallback = vocabulary
        # Piece lookup scans backward from a node and stops once the text is not a suffix of any piece.
        suffixes = (piece[start:] for piece in pieces for start in range(1, len(piece)))
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **pieces}
        self._unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest = max(map(len, pieces), default=1)
        self.clear()

    def clear(self) -> None:
        """Remove all nodes except the root."""
        self._children, self.scores, self.counts = {}, [0.0], [0]

    def measure(self, word: str) -> tuple[int, float]:
        """Return the token count and score of a word's best segmentation."""
        if len(self.scores) > _TRIE_NODES:
            self.clear()
        node = self.insert(word)
        return self.counts[node], self.scores[node]

    def insert(self, word: str) -> int:
        """Insert a word and return its terminal node. Only new prefixes are scored."""
        children, node, path = self._children, 0, [0]
        for character in word[:_DEPTH]:
            edge = ord(character) << 32 | node
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(word, path)
            path.append(node)
        return node if len(word) <= _DEPTH else self._run_on(word, path)

    def _run_on(self, word: str, path: list[int]) -> int:
        """Score a word past ``_DEPTH`` in chunks, carrying over only one piece length of nodes."""
        size = len(self.scores)
        for start in range(_DEPTH, len(word), _DEPTH):
            tail = path[-self._longest :]
            for values in (self.scores, self.counts):
                values[size:] = [values[node] for node in tail]
            path = list(range(size, size + len(tail)))
            chunk = word[start + 1 - len(tail) : start + _DEPTH]
            while len(path) <= len(chunk):
                path.append(self._add_node(chunk, path))
        return path[-1]

    def _add_node(self, word: str, path: list[int]) -> int:
        """Add and score a node for the next prefix after ``path``. Ties favor the longer last piece."""
        scores = self.scores
        suffix_scores = self._endings
        end = len(path)
        best_score = scores[path[-1]] + self._unknown
        predecessor = None
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(word[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score, predecessor = score, path[start]
        if predecessor is None:
            n_fallback_tokens = (
                len(word[end - 1].encode()) if self._byte_fallback else 1
            )
            self.counts.append(self.counts[path[-1]] + n_fallback_tokens)
        else:
            self.counts.append(self.counts[predecessor] + 1)
        scores.append(best_score)
        return len(scores) - 1


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Compute ``(doc_id, n_words, n_tokens, log_probability)`` per document, without a shuffle.

    Pre-tokens are words prefixed with the word-start marker; whitespace itself adds no tokens. An
    unknown character counts as one token, or one per byte if the vocabulary uses byte fallback.
    All metrics are zero for a text with no words.
    """

    def count_partition(batches: Batches) -> Batches:
        trie = PrefixTrie(vocabulary)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            words = Words.of(batch["text"])
            pre_tokens = WORD_START + words.distinct.to_numpy(zero_copy_only=False)
            word_stats = np.fromiter(
                chain.from_iterable(map(trie.measure, pre_tokens)), float
            )
            counts, scores = map(
                words.sum_per_text, word_stats.reshape(-1, 2)[words.codes].T
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_tokens": counts.astype(np.int64),
                    "log_probability": scores,
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, log_probability double"
    return select_utf8_texts(docs).mapInArrow(count_partition, schema)
