"""Read and write web pages as Zstandard WARC archives on any file system that Spark supports.

Each task processes whole archives of bounded size (see ``warc_format``). Files are written through
Spark's own writer, so losing an executor mid-write leaves no partial archive.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.batches import Batches
from tastegrid.llm.warc_format import (
    SKIPPABLE_MAGIC_RANGE,
    WarcRecord,
    WarcError,
    compress_archive,
    format_record,
    read_archive,
    build_skippable_frame,
)
from tastegrid.operators.skew import lookup, salted_join
from tastegrid.sources.storage import Folder, cut_lineage

ARCHIVE_SUFFIX = ".warc.zst"
# ISO 28500 profile for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Target URI for pages without a URL.
PLACEHOLDER_URL = "about:invalid"
# Reserved URI characters (RFC 3986) and the percent sign, which are left unescaped.
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_RECORDS_SCHEMA = (
    "path string, offset long, fields map<string, string>, payload binary, error string"
)
# Target size of each Arrow batch emitted by a read task.
_BATCH_BYTES = 8 << 20
# Estimated size of a broadcast table row: a digest, a page id and a record id.
_ORIGINAL_REF_BYTES = 200


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to archives in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest id (nulls last) become responses
    and the rest become revisits. Ids are stored in the Page-ID header field, and invalid URI
    characters are percent-encoded. Rows that match on all three columns produce identical records.

    Args:
        pages: The pages to write.
        path: Output directory, which must not already exist.
        min_revisit_bytes: Smaller payloads are not deduplicated, as a revisit would save no space.
        archive_bytes: Target uncompressed size of the records in each archive.
        captured_at: Capture timestamp for all records. Defaults to the current time.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    records = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    records = records.withColumn("digest", sha2("payload", 256))
    records = records.withColumn("record_id", _record_id())
    first_record = F.min(
        struct(col("page_id").isNull().alias("is_last"), "page_id", "record_id")
    )
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record.alias("original"), count("*").alias("n"))
    )
    originals = cut_lineage(originals.where("n > 1").drop("n"))
    records = lookup(records, originals, "digest", row_bytes=_ORIGINAL_REF_BYTES)

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = records.mapInArrow(
        partial(_build_archives, date, archive_bytes), "value binary"
    )
    writer = archives.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep="\n")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move_in(f"{path}/{name}", name.removesuffix(".txt") + ARCHIVE_SUFFIX)


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so that task retries produce the same record id."""
    md5_hex = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_archives(date: str, archive_bytes: int, batches: Batches) -> Batches:
    chunks = (
        batch.slice(i, 256) for batch in batches for i in range(0, batch.num_rows, 256)
    )
    records = (
        _format_page_record(date, **page)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for record_group in _batch_by_size(
        ((len(record), record) for record in records), archive_bytes
    ):
        # Spark's text writer appends a newline to each value, which completes the trailing frame.
        archive = (
            compress_archive(record_group)
            + build_skippable_frame(SKIPPABLE_MAGIC_RANGE[0], b"\n")[:-1]
        )
        yield pa.record_batch({"value": [archive]})


def _format_page_record(
    date: str, page_id, url, payload, digest, record_id, original
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or PLACEHOLDER_URL, URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": original["record_id"] if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    return format_record(fields, http_header if is_revisit else http_header + payload)


def _batch_by_size(
    sized_items: Iterator[tuple[int, object]], target_bytes: int
) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for size, item in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all ``*.warc.zst`` files under ``path``, validating record headers and lengths.

    A frame that is corrupt, too large or not exactly one valid record fails the job with its file
    and offset. If ``strict`` is false, it yields a row with an ``error`` instead and reading resumes
    at the next frame. Each compressed file is loaded into memory whole, which Spark limits to 2 GB.

    Returns:
        The frame's ``path`` and ``offset``, ``record_type``, ``record_id``, ``refers_to_record``,
        ``url``, ``page_id``, all header ``fields``, ``payload`` and ``error``.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batch: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, result in read_archive(content.as_py(), max_record_bytes):
                location = {"path": file_path, "offset": offset}
                if isinstance(result, WarcRecord):
                    yield len(result.payload) + 100 * len(
                        result.fields
                    ), location | result._asdict()
                elif strict:
                    raise WarcError(f"{file_path} at byte {offset}: {result}")
                else:
                    yield len(file_path), location | {"error": str(result)}

    def read_partition(batches: Batches) -> Batches:
        for rows in _batch_by_size(
            (row for batch in batches for row in parse_files(batch)), _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    records = (
        reader.load(path, "binaryFile")
        .select("path", "content")
        .mapInArrow(read_partition, schema)
    )
    return records.selectExpr(
        "path",
        "offset",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-refers-to'] AS refers_to_record",
        f"nullif(fields['warc-target-uri'], '{PLACEHOLDER_URL}') AS url",
        "try_cast(fields['page-id'] AS long) AS page_id",
        "fields",
        "payload",
        "error",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` (e.g. ``payload`` or derived columns) from its response.

    Also adds ``refers_to``, the response's ``page_id``. All of these are null for a revisit whose
    response is missing. ``records`` is scanned more than once, so persist it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(is_revisit).drop("refers_to", *columns)
    responses = responses.dropDuplicates(["refers_to_record"])
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(
        salted_join(revisits, responses, "refers_to_record")
    )
