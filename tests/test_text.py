"""Tests for line parsing, text file I/O and file-based jobs."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tastegrid import AlsParams
from tastegrid.functions.lines import HEADER
from tastegrid.operators.parsing import (
    find_malformed_lines,
    build_file_report,
    parse_ratings,
)
from tastegrid.operators.splits import user_prefix_subsets
from tastegrid.plans import files
from tastegrid.settings import GROUP_ROWS, configured
from tastegrid.sources import text
from tastegrid.sources.storage import create_local_table
from tastegrid.sources.versions import read_published
from tests.support.compare import assert_same_rows
from tests.support.data import BAD_LINES, MAX_LONG, EDGE_CASE_RATING_LINES
from tests.support.session import table


def make_lines_df(spark, lines):
    return create_local_table(spark, [(line,) for line in lines], "raw_line string")


def content(folder) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))


@pytest.fixture
def folder(tmp_path):
    """Create a directory of three synthetic rating files with one intentionally malformed line."""
    root = tmp_path / "in"
    (root / "older").mkdir(parents=True)
    (root / "a b+c.csv").write_bytes(
        f"{HEADER}\n1,2,3.0,4\n{HEADER}\n1,2,oops,4\n".encode()
    )
    (root / "b.dat").write_bytes(b"5,6,4.5,7\r\n5,6,4.5,7")
    (root / "older" / "c.csv.gz").write_bytes(gzip.compress(b"10,2,1.0,-13\n"))
    return str(root)


RATINGS = [(1, 2, 3.0, 4), (5, 6, 4.5, 7), (5, 6, 4.5, 7), (10, 2, 1.0, -13)]


@pytest.mark.parametrize("ansi", [True, False])
def test_lines_are_classified_as_header_rating_or_malformed_with_reason(spark, ansi):
    expected_malformed = [
        (line, reason) for reason, lines in BAD_LINES.items() for line in lines
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = make_lines_df(
            spark, [HEADER, *dict(expected_malformed), *EDGE_CASE_RATING_LINES]
        )
        assert_same_rows(find_malformed_lines(lines_df), expected_malformed)
        assert_same_rows(
            parse_ratings(lines_df, strict=False), EDGE_CASE_RATING_LINES.values(), 0
        )


def test_strict_parsing_reports_malformed_line_even_on_count(spark):
    assert (
        parse_ratings(make_lines_df(spark, [HEADER, *EDGE_CASE_RATING_LINES])).count()
        == 6
    )
    with pytest.raises(PySparkException, match=r"too_few_fields.*'1,2,3\.0'"):
        parse_ratings(make_lines_df(spark, ["1,2,3.0,4", "1,2,3.0"])).count()


def test_load_quarantines_malformed_lines_and_is_idempotent(spark, folder, tmp_path):
    source = files.RatingFiles(spark, folder, str(tmp_path / "bad"))
    for _ in range(2):
        files.load(source, str(tmp_path / "table"))
        assert_same_rows(read_published(spark, str(tmp_path / "table")), RATINGS)
        quarantined_df = read_published(spark, source.quarantine)
        assert_same_rows(quarantined_df, [("a b+c.csv", 4, "1,2,oops,4", "bad_rating")])


def test_strict_load_reports_malformed_line_and_writes_no_table(
    spark, folder, tmp_path
):
    with pytest.raises(
        files.BadLineError, match=r"a b\+c\.csv.*bad_rating.*1,2,oops,4"
    ):
        files.load(
            files.RatingFiles(spark, folder, strict=True), str(tmp_path / "table")
        )
    assert not (tmp_path / "table").exists()
    assert files.RatingFiles(spark, f"{folder}/b.dat", strict=True).read().count() == 2


def test_read_lines_repartitions_to_requested_count(spark, folder):
    assert text.read_lines(spark, folder, partitions=12).rdd.getNumPartitions() == 12


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    # Two lines are intentionally malformed.
    lines = ["oops" if n in (3456, 4999) else f"{n},2,3.0,4" for n in range(1, 5001)]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    source = files.RatingFiles(
        spark, f"{tmp_path}/long.csv", f"{tmp_path}/bad", partitions=9
    )
    expected_report = [("long.csv", 5000, 0, 4998, 2, 3456, False)]
    assert len(source.read().inputFiles()) >= 9
    assert_same_rows(source.validate(), expected_report)
    assert_same_rows(
        read_published(spark, source.quarantine).select("line_no"), [(3456,), (4999,)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 7000}):
        numbered_df = text.read_lines(spark, source.path)
        assert_same_rows(numbered_df.drop("file_name"), enumerate(lines, 1))
        assert_same_rows(build_file_report(numbered_df), expected_report)


def test_line_numbers_are_continuous_across_restored_part_files(spark, tmp_path):
    rows = [(name, n, f"{name}{n}") for name in ("a=b", "c") for n in range(1, 40)]
    with configured(spark, {GROUP_ROWS: 3}):
        text.restore_files(table(spark, "rating_lines", rows), str(tmp_path / "files"))
    assert_same_rows(text.read_lines(spark, str(tmp_path / "files")), rows)


def test_job_scans_input_files_once(spark, folder, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_scan_lines = text.scan_lines

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    lines_df = original_scan_lines(spark, folder)
    monkeypatch.setattr(
        text, "scan_lines", lambda *_: lines_df.mapInArrow(count_rows, lines_df.schema)
    )
    preview_df = files.train_and_preview(
        files.RatingFiles(spark, folder), AlsParams(iterations=1)
    )
    assert preview_df.first().n_lines == rows_scanned.value == 7


def test_subsets_are_appended_as_crlf_lines(spark, folder, tmp_path):
    for _ in range(2):
        written_df = files.write_subsets(
            files.RatingFiles(spark, folder), str(tmp_path / "out")
        )
    assert dict(written_df.groupBy("tier").count().collect()) == {
        1: 2,
        2: 2,
        3: 6,
        4: 6,
        5: 8,
    }
    assert content(tmp_path / "out" / "tier=1") == b"1,2,3.0,4\r\n" * 2


def test_tier_cutoffs_are_computed_in_double_precision(spark):
    ratings_df = table(spark, "ratings", [(63, 1, 1.0, 1), (90, 1, 1.0, 1)])
    assert 90 * (7 / 10) < 63
    tiers_df = user_prefix_subsets(ratings_df, 10).filter("user_id = 63").select("tier")
    assert_same_rows(tiers_df, [(8,), (9,), (10,)])


def test_every_tier_contains_all_rows_when_all_user_ids_are_negative(spark):
    ratings_df = table(spark, "ratings", [(-3, 1, 1.0, 1), (-50, 1, 1.0, 1)])
    assert user_prefix_subsets(ratings_df).count() == 10


def test_extreme_values_round_trip_exactly(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 1e7, 2e23, 1 / 3]
    rows = [(-MAX_LONG - 1, MAX_LONG, value, -n) for n, value in enumerate(values)]
    text.write_ratings(table(spark, "ratings", rows), str(tmp_path))
    assert_same_rows(text.read_written_ratings(spark, str(tmp_path)), rows, 0)
    assert_same_rows(
        files.RatingFiles(spark, str(tmp_path), strict=True).read(), rows, 0
    )


def test_predictions_are_saved_as_nested_pairs(spark, tmp_path):
    rows = [(0, -1, 3.0, 1.5e-9)]
    predictions_df = create_local_table(
        spark, rows, "user_id long, item_id long, rating double, prediction double"
    )
    text.write_predictions(predictions_df, str(tmp_path / "out"))
    assert content(tmp_path / "out") == b"((0,-1),(3.0,1.5E-9))\n"
    assert_same_rows(text.read_predictions(spark, str(tmp_path / "out")), rows, 0)
