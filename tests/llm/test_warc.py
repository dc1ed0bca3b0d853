"""Test WARC round trips and the detection and location of corrupt records. All pages are synthetic."""

import base64
import hashlib
import struct

import duckdb
import pytest
import zstandard

from tastegrid.llm import jobs
from tastegrid.llm.warc import read_archives, resolve_revisits, write_archives
from tastegrid.llm.warc_format import WarcRecord, WarcError, parse_record, read_archive
from tastegrid.sources.storage import cut_lineage, create_local_table
from tests.llm.corpus import prose, write_data_folder, with_conflicting_columns
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    *((n, f"http://example.org/{n}", prose(n if n % 3 else 0)) for n in range(10, 200)),
    (1, None, None),
    (2, "http://example.org/", ""),
    *((n, "http://example.org/", "é" * 50) for n in (3, 3, 4)),
    *((n, "http://example.org/", "x" * 99) for n in (5, 6)),
    (7, "http://example.org/", "\r\n\r\nWARC/1.1\r\n\0\n" * 60_000),
    (7, "http://example.org/", prose(11)),
    (None, "http://example.org/", prose(0)),
    (None, None, prose(1)),
]
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:example:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:%s\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"hello").digest())


def expected_listing(folder, pattern=""):
    create_view_sql = f"CREATE VIEW pages AS FROM '{folder}/pages.parquet{pattern}'"
    return (
        duckdb.connect()
        .execute(create_view_sql)
        .execute(jobs.ARCHIVED_PAGES_SQL)
        .fetchall()
    )


def test_job_matches_sql(spark, supplied_corpus):
    listing_df = jobs.warc_round_trip(spark, supplied_corpus)
    assert_same_rows(listing_df, expected_listing(supplied_corpus))


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_job_matches_sql_on_edge_case_pages(spark, any_size, tmp_path, rows):
    folder = write_data_folder(
        with_conflicting_columns(create_local_table(spark, rows, PAGES_SCHEMA)),
        tmp_path,
        "pages",
    )
    assert_same_rows(
        jobs.warc_round_trip(spark, folder), expected_listing(folder, "/*.parquet")
    )


def test_archives_round_trip_and_decompress_with_standard_zstd(spark, tmp_path):
    folder = tmp_path / "archives"
    write_archives(
        create_local_table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).coalesce(1),
        str(folder),
        100,
        60_000,
    )
    pages_df = resolve_revisits(
        cut_lineage(read_archives(spark, str(folder))), "payload"
    )
    expected = [
        (page_id, url, (html or "").encode()) for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(pages_df.select("page_id", "url", "payload"), expected)

    first_file, *other_files = sorted(folder.glob("part*.warc.zst"))
    data = first_file.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert other_files and magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        data, read_across_frames=True
    )
    assert (
        reader.read().count(b"WARC/1.1\r\n")
        == len(list(read_archive(data, 1 << 20)))
        > 50
    )
    assert all(
        isinstance(result, WarcError)
        for _, result in read_archive(data[8 + size :], 1 << 20)
    )


def test_parses_record_from_third_party_writer():
    record = parse_record(WARC_RECORD)
    assert (record.payload, record.fields["note"]) == (b"hello", "folded line")


# Each case deliberately corrupts the record.
@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.0", b"WARC/9.0", "unknown version"),
        (b"Note:", b"Note", "not a named field"),
        (b"WARC-Date", b"Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"URI", "warc-target-uri is missing"),
        (b"Length: 5", b"Length: 4", "content-length is 4, not 5"),
        (b"Length: 5", b"Length: -5", "not a number"),
        (b"hello\r\n\r\n", b"hello", "no end"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + WARC_RECORD, "content-length is 5"),
        (b"hello", b"jello", "warc-block-digest does not match"),
    ],
)
def test_rejects_invalid_record(old, new, fault):
    with pytest.raises(WarcError, match=fault):
        parse_record(WARC_RECORD.replace(old, new))


def test_reader_continues_after_corrupt_frames_unless_strict(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(WARC_RECORD)
    # Deliberately corrupt input: a bad checksum, an oversized frame and a truncated frame.
    data = (
        frame
        + frame[:-4]
        + bytes(4)
        + zstandard.compress(bytes(10**6))
        + frame
        + frame[:20]
    )
    result_types = [type(result) for _, result in read_archive(data, 1000)]
    assert result_types == [WarcRecord, WarcError, WarcError, WarcRecord, WarcError]

    (tmp_path / "a.warc.zst").write_bytes(data)
    records = (
        read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    )
    assert [record.error is None for record in records] == [
        result_type is WarcRecord for result_type in result_types
    ]
    with pytest.raises(Exception, match=f"a.warc.zst at byte {len(frame)}"):
        read_archives(spark, str(tmp_path)).collect()
