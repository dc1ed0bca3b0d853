"""Compression-based language identification using per-language Zstandard dictionaries.

Each dictionary is raw text in one language. Zstandard replaces matching text with back-references
into it, so a text compresses best with the dictionary of its own language (Benedetto et al., 2002).
"""

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastegrid.functions.batches import Batches
from tastegrid.llm.documents import select_utf8_texts, text
from tastegrid.settings import broadcast_bytes
from tastegrid.sources.storage import cut_lineage

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

_PASSAGE_CHARS = 128
# At this level and above, Zstandard also uses four-byte matches, such as short function words.
_COMPRESSION_LEVEL = 6
# Zstandard stores short texts uncompressed regardless of the dictionary. Padding prevents that.
_TAIL_PADDING = bytes(64)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def fit_dictionaries(
    labelled_docs: DataFrame, passages: int = 1024
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending amount of text.

    Texts are split into 128-character passages, and each dictionary samples at most ``passages``
    distinct ones by keeping the minimum-hash passage in each of that many hash buckets. The sample
    depends only on the texts and labels. Rows with no label or no letters are ignored.
    """
    passage_array = regexp_extract_all(text(), lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages_df = labelled_docs.select(
        col("lang").cast("string"), explode(passage_array).alias("passage")
    )
    passages_df = passages_df.filter(
        col("lang").isNotNull() & col("passage").rlike(r"\p{L}")
    )
    buckets = passages_df.groupBy(
        "lang", pmod(xxhash64("passage"), lit(passages)).alias("slot")
    )
    min_hash_passage = min_by("passage", xxhash64("passage")).alias("passage")
    sample = cut_lineage(buckets.agg(min_hash_passage, count("*").alias("n")))
    size = sample.agg(F.sum(octet_length(concat("lang", "passage")))).first()[0]
    if (size or 0) > broadcast_bytes(labelled_docs.sparkSession):
        raise ValueError(
            f"the dictionaries take {size} bytes; sample fewer passages per language"
        )
    sorted_passages = sort_array(collect_list(struct("slot", "passage")))["passage"]
    languages = (
        sample.groupBy("lang")
        .agg(-F.sum("n"), array_join(sorted_passages, " "))
        .collect()
    )
    languages.sort(key=lambda row: (row[1], row.lang))
    return {lang: _normalize_text(content) for lang, _, content in languages}


def _normalize_text(content: str) -> bytes:
    """Lowercase and replace ASCII non-letters with spaces, as they carry no language signal."""
    return f" {content.lower()} ".encode().translate(_LETTERS_ONLY_TABLE)


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Predict languages by compressing each full text with every dictionary, without a shuffle.

    Returns:
        ``doc_id``; ``nearest``, the language with the smallest compressed size (the first on a
        tie); ``margin``, its relative size reduction (0 to 1) over the runner-up or over
        compression without a dictionary, whichever compresses better; and ``language``, which is
        ``nearest``, or "und" if the margin is below ``min_margin``. If the text has no letters or
        there are no dictionaries, both language columns are "und" and the margin is 0.
    """
    languages = list(dictionaries)

    def predict_batches(batches: Batches) -> Batches:
        compressors = [_build_compressor(content) for content in dictionaries.values()]
        baseline_compressor = zstandard.ZstdCompressor(1)

        def predict_language(content: str) -> tuple[str, float]:
            if not languages or not any(map(str.isalpha, content)):
                return UNDETERMINED, 0.0
            data = _normalize_text(content) + _TAIL_PADDING
            sizes = [len(compressor.compress(data)) for compressor in compressors]
            runner_up_size = min(
                [*sorted(sizes)[1:], len(baseline_compressor.compress(data))]
            )
            return languages[sizes.index(min(sizes))], max(
                0.0, 1 - min(sizes) / runner_up_size
            )

        for batch in batches:
            labels, margins = zip(
                *(predict_language(content.as_py()) for content in batch["text"])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "nearest": labels, "margin": margins}
            )

    predictions = select_utf8_texts(docs).mapInArrow(
        predict_batches, "doc_id long, nearest string, margin double"
    )
    accepted_lang = when(col("margin") >= min_margin, col("nearest")).otherwise(
        UNDETERMINED
    )
    return predictions.withColumn("language", accepted_lang)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
