"""Tests for ratings file repair. All lines are synthetic, and many are deliberately malformed."""

from pathlib import Path

import pytest

from tastegrid.cli import main
from tastegrid.plans import archive, files
from tastegrid.sources.storage import Folder
from tests.support.compare import assert_same_rows
from tests.support.data import write_tables

RATING, NOTHING = (1, 2, 3.5, 4), (None,) * 4
LINES_BY_STATUS = {
    "valid": [
        "\ufeff1,2,3.5,4",
        "1,2,3.5,4",
        " +1 ,02,35e-1,4,x::y",
        "1,\ufeff2,3.\ufeff5,4",
    ],
    "repaired": [
        "1::2::3.5::4",
        "1\t2\t3.5\t4\t",
        '"1", "2" ,"3.5","4"',
        '1,2::"3.5"\t4',
        "1,2,3.5,4::extra",
        "1::2::3.5::4:::",
    ],
    "header": [
        "userId,movieId,rating,timestamp",
        '\ufeff"USERID":: movieid \t"Rating",timestamp ',
    ],
    "bad": [
        "",
        "1;2;3.5;4",
        "1:::2::3.5::4",
        '""1"",2,3.5,4',
        '" 1",2,3.5,4',
        '"1,2,3.5,4"',
        '",2,3.5,4',
        "\t1,2,3.5,4",
        "1::2::NaN::4",
        "1::2::3.5::9223372036854775808",
        "userId,movieId,rating,timestamp,",
        "u\u017ferId,movieId,rating,timestamp",
        "user\u0130d,movieId,rating,timestamp",
    ],
}
CASES = [
    (line, status) for status, lines in LINES_BY_STATUS.items() for line in lines
] * 5
EXPECTED_REPORT = [
    (
        "a.dat",
        position,
        status,
        *(RATING if status in ("valid", "repaired") else NOTHING),
    )
    for position, (_, status) in enumerate(CASES, 1)
]
N_RATINGS = sum(row[3:] == RATING for row in EXPECTED_REPORT)


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "a.dat").write_bytes(
        "".join(f"{line}\r\n" for line, _ in CASES).encode()
    )
    return str(tmp_path / "a.dat")


def read_file_contents(directory: Path, pattern: str = "*") -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in directory.rglob(pattern) if path.is_file()
    }


@pytest.mark.parametrize("partitions", [None, 7])
def test_repair_reports_every_line_and_quarantines_bad_lines(
    spark, source, tmp_path, partitions
):
    output_dir = tmp_path / "out"
    assert_same_rows(
        files.repair_files(spark, source, str(output_dir), partitions), EXPECTED_REPORT
    )
    part_files = read_file_contents(output_dir / "ratings", "part-*")
    assert b"".join(part_files.values()) == b"1,2,3.5,4\r\n" * N_RATINGS
    assert (len(part_files) > 1) == bool(partitions)
    bad_lines = [
        ("a.dat", line_no, line)
        for line_no, (line, status) in enumerate(CASES, 1)
        if status == "bad"
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert_same_rows(
        quarantine_df.filter("reason IS NOT NULL").drop("reason"), bad_lines
    )


def test_repaired_files_need_no_further_repair(spark, source, tmp_path):
    assert main(["repair", source, f"{tmp_path}/once", "--parallelism", "3"]) == 0
    repaired_path = f"{tmp_path}/once/ratings"
    assert_same_rows(
        files.RatingFiles(spark, repaired_path, strict=True).read(),
        [RATING] * N_RATINGS,
    )
    expected = [("a.dat", i + 1, "valid", *RATING) for i in range(N_RATINGS)]
    assert_same_rows(
        files.repair_files(spark, repaired_path, f"{tmp_path}/twice"), expected
    )


def test_repair_recovers_from_interruption_and_is_idempotent(spark, source, tmp_path):
    output_dir = tmp_path / "out"
    original_move_in = Folder.move_in

    def fail_on_ratings_commit(folder, staging_path, name):
        if name == "ratings":
            raise InterruptedError
        original_move_in(folder, staging_path, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_in", fail_on_ratings_commit)
        files.repair_files(spark, source, str(output_dir))
    assert not (output_dir / "ratings").exists()
    files.repair_files(spark, source, str(output_dir))
    assert spark.read.text(f"{output_dir}/ratings").count() == N_RATINGS
    contents_before = read_file_contents(output_dir)
    assert_same_rows(
        files.repair_files(spark, source, str(output_dir), 5), EXPECTED_REPORT
    )
    assert read_file_contents(output_dir) == contents_before


def test_rejects_output_dir_with_conflicting_content(spark, source, tmp_path):
    with pytest.raises(ValueError, match="not empty"):
        files.repair_files(spark, source, str(tmp_path))
    files.repair_files(spark, source, f"{tmp_path}/out")
    Path(source).write_bytes(Path(source).read_bytes().replace(b"1::2", b"1::3"))
    with pytest.raises(ValueError, match="other lines"):
        files.repair_files(spark, source, f"{tmp_path}/out")


def test_positions_are_contiguous_when_archive_line_numbers_have_gaps(spark, tmp_path):
    lines = [
        ("a.dat", 7 * position, line) for position, (line, _) in enumerate(CASES, 1)
    ]
    data = write_tables(tmp_path, rating_lines=lines[::-1])
    assert_same_rows(archive.repair_rating_files(spark, data.folder), EXPECTED_REPORT)
    assert_same_rows(data.query(archive.REPAIRED_LINES_SQL), EXPECTED_REPORT)
