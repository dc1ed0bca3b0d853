"""Document scoring by pseudo-likelihood under a masked language model fitted to the corpus.

Each word is masked in turn and predicted from its left and right context, and the conditional
log-probabilities are summed (Salazar et al., 2020). The prediction is class-factored (Goodman,
2001): a window network predicts the word's class, and corpus counts give the word's probability
within that class. Every prediction is thus a normalized distribution over all corpus words.

Tasks hold the counts of frequent words in memory. Rare word counts grow with the corpus, so they
stay in a table that is joined to the words of the documents.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    transform,
    try_divide,
    xxhash64,
)

from tastegrid.functions.batches import Batches, indices_within_groups
from tastegrid.llm.documents import Words, split_batches_by_bytes, select_utf8_texts
from tastegrid.llm.window_network import WindowNetwork
from tastegrid.operators.skew import salted_join
from tastegrid.sources.storage import ScratchTable

# Bytes of text that a task splits into words at a time.
_BATCH_BYTES = 4 << 20
# Longer words are treated as rare, which bounds the vocabulary size in bytes.
_WORD_BYTES = 64
# The first embeddings are reserved: one for padding at text boundaries and one per possible last
# byte of a word, which captures punctuation and inflection even for out-of-vocabulary words.
_SHARED_INPUTS = 1 + 256
# Number of networks that one task averages in the tree aggregation.
_FAN_IN = 32

_WEIGHTS_SCHEMA = "shard long, n long, weights binary"


@dataclass(frozen=True)
class MaskedLmParams:
    """Model architecture and training hyperparameters.

    Attributes:
        vocabulary: Maximum number of word counts held by a task. All rarer words form one class.
        embedded: Maximum number of words with a dedicated embedding. Other words use the shared
            embedding for their last byte.
        classes: Maximum number of output classes.
        radius: Number of context words on each side.
        width: Embedding dimension.
        hidden: Hidden layer size.
        mask_every: Mask one in this many words for training. By default, every word of every
            distinct text is masked in turn.
        epochs: Number of passes over the masked words.
        waves: Number of rounds per epoch; networks trained in parallel are averaged after each.
        shard_windows: Number of masked words that each network is trained on per round.
        batch_windows: Number of masked words per gradient step.
        rate: Learning rate in the first round, after which it decays linearly.
        seed: Random seed for weight initialization, masking and training order.
    """

    vocabulary: int = 1 << 17
    embedded: int = 8192
    classes: int = 128
    radius: int = 2
    width: int = 16
    hidden: int = 32
    mask_every: int = 1
    epochs: int = 1
    waves: int = 4
    shard_windows: int = 250_000
    batch_windows: int = 256
    rate: float = 1.5
    seed: int = 42


class Vocabulary(NamedTuple):
    """The frequent words. Per-word arrays have an extra last entry that represents any rare word.

    Attributes:
        words: The in-vocabulary words, sorted bytewise.
        classes: The class id of each word.
        inputs: The id of each word's dedicated embedding, or 0 if it has none.
        log_shares: Each word's log-probability within its class, using a count of 1 for rare words.
        priors: The relative frequency of each class in the corpus.
    """

    words: pa.Array
    classes: np.ndarray
    inputs: np.ndarray
    log_shares: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(
        cls, word_counts: pa.Table, rare_total: int, params: MaskedLmParams
    ) -> "Vocabulary":
        """Build a vocabulary from ``(word, n)`` rows and the total count of all other words.

        Classes are equal-frequency bins of the sorted words. A frequent word fills a bin alone;
        other bins hold words with similar prefixes, so mostly of one case, script and language.
        """
        word_counts = word_counts.sort_by("word")
        counts = np.append(word_counts["n"].to_numpy(), max(1, rare_total)).astype(
            float
        )
        bins = (
            (np.cumsum(counts) - counts / 2) / counts.sum() * (params.classes - 1) // 1
        )
        classes = np.unique(np.append(bins[:-1], params.classes), return_inverse=True)[
            1
        ]
        class_totals = np.bincount(classes, counts)
        in_class_probs = np.append(counts[:-1], 1) / class_totals[classes]
        top_indices = np.argsort(-counts[:-1], kind="stable")[: params.embedded]
        id_dtype = np.min_scalar_type(
            max(_SHARED_INPUTS + len(top_indices), len(class_totals))
        )
        input_ids = np.zeros(len(counts), dtype=id_dtype)
        input_ids[top_indices] = _SHARED_INPUTS + np.arange(len(top_indices))
        words = word_counts["word"].combine_chunks()
        priors = class_totals / class_totals.sum()
        return cls(
            words, classes.astype(id_dtype), input_ids, np.log(in_class_probs), priors
        )

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's embedding id (dedicated or shared) and vocabulary index."""
        word_ids = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        word_bytes = words.cast(pa.binary())
        last_bytes = b"".join(
            pc.binary_slice(word_bytes, -1).to_numpy(zero_copy_only=False)
        )
        shared_ids = 1 + np.frombuffer(last_bytes, np.uint8).astype(self.inputs.dtype)
        return (
            np.where(self.inputs[word_ids] > 0, self.inputs[word_ids], shared_ids),
            word_ids,
        )

    def rare_words(self, words: Words) -> pa.ListArray:
        """Return the occurrences of out-of-vocabulary words in each text."""
        in_vocab = pc.is_in(words.distinct, self.words).to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(~in_vocab[words.codes])
        offsets = np.searchsorted(positions, np.append(0, np.cumsum(words.counts)))
        return pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[positions])
        )


class _TokenCode(NamedTuple):
    """Encodes (embedding, class) pairs as token ids, so a word is stored in about two bytes.

    A shared embedding can pair with any class, and a dedicated embedding with exactly one.
    """

    inputs: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_TokenCode":
        shared = np.indices((_SHARED_INPUTS, len(vocabulary.priors))).reshape(2, -1)
        dedicated = np.stack([vocabulary.inputs, vocabulary.classes])[
            :, vocabulary.inputs > 0
        ]
        return cls(
            *np.hstack([shared, dedicated[:, np.argsort(dedicated[0])]]).astype(
                dedicated.dtype
            )
        )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(len(self.inputs))

    def encode(self, input_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        offsets = np.searchsorted(self.inputs, input_ids)
        return (offsets + classes - self.classes[offsets]).astype(self.dtype)


class MaskedLm(NamedTuple):
    """A fitted masked language model.

    Attributes:
        vocabulary: The frequent words. Like the network, its size is bounded by ``params``.
        network: The network that predicts a word's class.
        params: The hyperparameters used for fitting.
        rare_counts: The ``hash`` and ``log_count`` of every rare word that occurs more than once.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    params: MaskedLmParams
    rare_counts: DataFrame | None

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return each word's log-probability in context, using a count of 1 for rare words."""
        input_ids, word_ids = (
            column[words.codes] for column in self.vocabulary.find(words.distinct)
        )
        contexts = _build_context_windows(input_ids, words.counts, self.params.radius)
        class_log_probs = self.network.log_probabilities(
            contexts, self.vocabulary.classes[word_ids]
        )
        return class_log_probs + self.vocabulary.log_shares[word_ids]


def fit_masked_lm(
    docs: DataFrame, params: MaskedLmParams = MaskedLmParams()
) -> MaskedLm:
    """Count words across all documents and train the model on the deduplicated texts.

    Texts are sharded by hash. In each round (wave), one network replica is trained per shard and
    the weights are averaged (McDonald et al., 2010), so the model does not depend on row order or
    partitioning. If the corpus has no words, the model assigns probability 1 to every word.
    """
    texts = select_utf8_texts(docs).select("text")
    vocabulary, rare_counts, n_words = _count_words(texts, params)
    n_inputs = _SHARED_INPUTS + np.count_nonzero(vocabulary.inputs)
    shape = n_inputs, 2 * params.radius, params.width, params.hidden
    network = WindowNetwork.initial(*shape, vocabulary.priors, params.seed)
    n_windows = n_words / params.mask_every
    n_shards = max(1, math.ceil(n_windows / params.waves / params.shard_windows))

    hashed = texts.withColumn("hash", expr(f"xxhash64({params.seed}, text) >>> 1"))
    encoded = hashed.mapInArrow(
        partial(_encode_batches, vocabulary), "hash long, tokens binary"
    )
    sharded = encoded.dropDuplicates(["hash"]).withColumns(
        {
            "wave": expr(f"hash % {params.waves}"),
            "shard": expr(f"(hash div {params.waves}) % {n_shards}"),
        }
    )
    examples = ScratchTable(sharded, ["wave"])
    n_waves = params.epochs * params.waves
    for wave in range(n_waves):
        rate = params.rate * (1 - wave / n_waves)
        wave_examples = examples.rows.filter(col("wave") == wave % params.waves)
        replicas = _train_shards(
            wave_examples, network, _TokenCode.of(vocabulary), params, rate
        )
        if (weights := _average(replicas, n_shards)) is not None:
            network = network.with_weights(weights)
    examples.remove()
    return MaskedLm(vocabulary, network, params, rare_counts)


def score_documents(docs: DataFrame, model: MaskedLm) -> DataFrame:
    """Return ``(doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity)`` for each full text.

    Lower perplexity means the text is more similar to the training corpus. Unseen words are scored
    as if they occurred once. A text with no words has a log-likelihood of 0 and a null perplexity.
    Every row is scored, including rows with null or duplicate ids.
    """
    task_model = model._replace(rare_counts=None)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts,
                    "base": words.sum_per_text(task_model.log_probabilities(words)),
                    "rare": task_model.vocabulary.rare_words(words),
                }
            )

    schema = "doc_id long, n_tokens long, base double, rare array<string>"
    scored = select_utf8_texts(docs).mapInArrow(score_batches, schema)
    scored = scored.withColumn("rare", transform("rare", lambda word: xxhash64(word)))
    scored = ScratchTable(scored.withColumn("row", monotonically_increasing_id())).rows

    rare_occurrences = scored.select("row", explode("rare").alias("hash"))
    with_counts = salted_join(rare_occurrences, model.rare_counts, "hash", "inner")
    corrections = with_counts.groupBy("row").agg(
        F.sum("log_count").cast("double").alias("gain")
    )
    log_likelihood = col("base") + coalesce("gain", lit(0.0))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _count_words(
    texts: DataFrame, params: MaskedLmParams
) -> tuple[Vocabulary, DataFrame, int]:
    """Return the vocabulary of frequent words, the rare word counts and the total word count."""

    def count_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, 4 * _BATCH_BYTES):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    partial_counts = texts.mapInArrow(count_batches, "word string, n long")
    counts = ScratchTable(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_short = octet_length("word") <= _WORD_BYTES
    # N words have at most sqrt(2 N) distinct counts, so a single-partition window is safe.
    cumulative_words = F.sum("count").over(Window.orderBy(desc("n"))).alias("at_least")
    histogram = (
        counts.rows.filter(is_short).groupBy("n").count().select("n", cumulative_words)
    )
    cutoff = (
        histogram.filter(col("at_least") > params.vocabulary).agg(F.max("n")).first()[0]
    )
    in_vocab = is_short & (col("n") > (cutoff or 1))
    vocab_counts = counts.rows.filter(in_vocab).toArrow()
    # Use decimals so that sums do not depend on the aggregation order.
    log_count = log("n").cast("decimal(8, 6)").alias("log_count")
    rare_df = counts.rows.filter(~in_vocab & (col("n") > 1))
    rare_counts = ScratchTable(
        rare_df.select(xxhash64("word").alias("hash"), log_count)
    ).rows
    n_words = counts.rows.agg(F.sum("n")).first()[0] or 0
    counts.remove()
    rare_total = n_words - int(vocab_counts["n"].to_numpy().sum())
    return Vocabulary.of(vocab_counts, rare_total, params), rare_counts, n_words


def _encode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Encode each text as token ids. Context windows are much larger, so they are built later."""
    codec = _TokenCode.of(vocabulary)
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        words = Words.of(batch["text"])
        input_ids, word_ids = vocabulary.find(words.distinct)
        tokens = codec.encode(input_ids, vocabulary.classes[word_ids])[words.codes]
        per_text = np.split(tokens, np.cumsum(words.counts)[:-1])
        yield pa.record_batch(
            {"hash": batch["hash"], "tokens": [t.tobytes() for t in per_text]}
        )


def _build_context_windows(
    input_ids: np.ndarray, counts: np.ndarray, radius: int
) -> np.ndarray:
    """Return each word's context, given the concatenated ids of texts with ``counts`` words."""
    positions = np.arange(len(input_ids)) + radius * np.repeat(
        np.arange(len(counts)) + 1, counts
    )
    padded = np.zeros(
        len(input_ids) + radius * (len(counts) + 1), dtype=input_ids.dtype
    )
    padded[positions] = input_ids
    offsets = *range(-radius, 0), *range(1, radius + 1)
    return np.column_stack([padded[positions + offset] for offset in offsets])


def _build_masked_examples(
    texts: pa.Table, codec: _TokenCode, params: MaskedLmParams
) -> np.ndarray:
    """Return one row per masked word in the encoded texts: its context, then its class label."""
    tokens = np.frombuffer(b"".join(texts["tokens"].to_numpy()), codec.dtype)
    counts = pc.binary_length(texts["tokens"]).to_numpy() // codec.dtype.itemsize
    contexts = _build_context_windows(codec.inputs[tokens], counts, params.radius)
    mask_keys = np.repeat(
        texts["hash"].to_numpy() >> 32, counts
    ) + indices_within_groups(counts)
    return np.column_stack([contexts, codec.classes[tokens]])[
        mask_keys % params.mask_every == 0
    ]


def _train_shards(
    examples: DataFrame,
    start: WindowNetwork,
    codec: _TokenCode,
    params: MaskedLmParams,
    rate: float,
) -> DataFrame:
    """Train a replica of ``start`` per shard, and return its weights and example count ``n``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = _build_masked_examples(shard.sort_by("hash"), codec, params)
        windows = windows[np.random.default_rng(params.seed).permutation(len(windows))]
        network = start.with_weights(start.flat())
        for offset in range(0, len(windows), params.batch_windows):
            batch = windows[offset : offset + params.batch_windows]
            network.descend(
                batch[:, :-1], batch[:, -1], rate * len(batch) / params.batch_windows
            )
        weights = [network.flat().tobytes()]
        return pa.table(
            {"shard": shard["shard"][:1], "n": [len(windows)], "weights": weights}
        )

    return examples.groupBy("shard").applyInArrow(train_shard, _WEIGHTS_SCHEMA)


def _average(networks: DataFrame, n_shards: int) -> np.ndarray | None:
    """Average the networks by tree aggregation, weighting each by its example count ``n``."""

    def average_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        weights = np.frombuffer(b"".join(group["weights"].to_numpy()), np.float32)
        n = group["n"].to_numpy()
        weights = (
            np.average(weights.reshape(len(n), -1), 0, n).astype(np.float32).tobytes()
        )
        return pa.table(
            {"shard": group["parent"][:1], "n": [n.sum()], "weights": [weights]}
        )

    networks = networks.filter("n > 0")
    while n_shards > 1:
        groups = networks.withColumn("parent", expr(f"shard div {_FAN_IN}")).groupBy(
            "parent"
        )
        networks = groups.applyInArrow(average_group, _WEIGHTS_SCHEMA)
        n_shards = math.ceil(n_shards / _FAN_IN)
    rows = networks.collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else None
