"""Jobs ``(spark, data_dir)`` that run the corpus operators on full tables with production settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding) as ``<name>.parquet``. Jobs return checksums instead of large
texts and token id arrays. Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    format_string,
    length,
    sha2,
    size,
)

from tastegrid.llm import block_search, language, masked_lm, token_counts, warc
from tastegrid.llm.mixing import MixPlan, plan_mix
from tastegrid.llm.packing import assemble_sequences, pack_pieces
from tastegrid.llm.quality import assess_quality
from tastegrid.llm.simhash import cluster_near_duplicates
from tastegrid.llm.suffix_dedup import find_repeated_spans
from tastegrid.llm.tokenizing import tokenize_and_chunk
from tastegrid.sources.storage import Folder, cut_lineage, new_folder

# Tokenizer for training sequences, its end-of-document token id, and the token count vocabulary.
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Table sizes large enough to parallelize but small enough to fit in a typical Parquet row group.
_REPARTITION_BYTES_RANGE = range(1 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it consists of a few small files.

    A small file is often a single row group, which is read by a single task. Per-row processing is
    expensive here relative to the input size, so such tables are repartitioned across all cores.
    """
    path = f"{data_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df, (n_files, n_bytes) = spark.read.parquet(path), Folder(spark, path).extent()
    return (
        df.repartition(n_cores)
        if n_files < n_cores and n_bytes in _REPARTITION_BYTES_RANGE
        else df
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a masked language model to the corpus and score each document by pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    return masked_lm.score_documents(docs, masked_lm.fit_masked_lm(docs))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document chunks into 2048-token sequences, with a checksum of each chunk's token ids."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    chunks = chunks.select("doc_id", "start", "length", "ids", "doc_tokens")
    return pack_pieces(chunks, summarize=crc32).withColumnRenamed("ids", "ids_crc32")


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build padded sequences of 2048 token ids, each with metadata for the chunks it contains."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    metadata_cols = "doc_id", "start", "length", "doc_tokens"
    packed = pack_pieces(chunks.select(*metadata_cols, "ids"))
    return assemble_sequences(packed, describe=[*metadata_cols, "offset"])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the full corpus into training sequences and return each chunk's position."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and summarize each page's record."""
    output = output or new_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    records = warc.read_archives(spark, output).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    resolved = warc.resolve_revisits(
        cut_lineage(records), "payload_bytes", "payload_digest"
    )
    return resolved.drop("record_id", "refers_to_record")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM firsts
"""


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using unigram segmentation."""
    vocabulary = token_counts.load_vocabulary(
        get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on 75% of the documents and predict for all of them.

    ``lang_pred`` is the best-matching language and ``score`` is its margin. ``lang_accepted`` is
    "und" when the margin is below the confidence threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.withColumn("held_out", is_held_out).selectExpr(
        "doc_id",
        "held_out",
        "nearest AS lang_pred",
        "margin AS score",
        "language AS lang_accepted",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    vectors = block_search.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter("vec_id % 100 = 0")
    return block_search.top_inner_products(queries, vectors, skip_own=True)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row, vec_id,
        list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS terms
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.row, q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(q.terms, lambda x, i: x * c.terms[i])), 0)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.row <> c.row WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and checksum the remaining text."""
    deduplicated = find_repeated_spans(read_table(spark, data_dir, "documents"))
    removed_bytes = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, cycling source weights through 5, 2, 1."""
    return plan_mix(docs, (5, 2, 1), budget=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for the mix, with its source's target."""
    mix = plan_source_mix(read_table(spark, data_dir, "documents"))
    join_condition = col("sources")[0].eqNullSafe(col("source"))
    return mix.documents.join(broadcast(mix.sources), join_condition).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(drawn_for) AS taken",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality filters."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )
