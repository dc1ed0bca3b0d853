"""Tests for the command-line interface."""

import pytest

from tastegrid import AlsParams
from tastegrid.cli import main, table_jobs
from tastegrid.sources.models import load_model
from tastegrid.sources.versions import read_published

QUICK_FIT_ARGS = ["--rank", "1", "--lambda", "0", "--iterations", "1"]


@pytest.fixture
def ratings_file(spark, tmp_path) -> str:
    """Write a synthetic rank-1 matrix that ``QUICK_FIT_ARGS`` fits exactly, plus one bad line."""
    lines = [f"{u},{i},{u * i}.0,{u}" for u in range(1, 6) for i in (1, 2)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ratings.csv").write_text("\n".join([*lines, "broken"]))
    return str(tmp_path / "in")


def parse_printed_table(capsys) -> list[dict]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    header, *rows = (
        [cell.strip() for cell in line.strip("|").split("|")] for line in lines
    )
    return [dict(zip(header, row)) for row in rows]


def test_train(ratings_file, capsys):
    assert main(["train", ratings_file, *QUICK_FIT_ARGS, "--parallelism", "3"]) == 0
    (report,) = parse_printed_table(capsys)
    assert report["n_ratings"] == "10"
    assert float(report["mse"]) < 1e-20


def test_validate(ratings_file, capsys):
    assert main(["validate", ratings_file, "--parallelism", "4"]) == 0
    (report,) = parse_printed_table(capsys)
    assert (report["first_bad_line_no"], report["accepted"]) == ("11", "false")


def test_preview(ratings_file, capsys):
    assert main(["preview", ratings_file, *QUICK_FIT_ARGS, "--rows", "3"]) == 0
    rows = [
        (row["user_id"], row["item_id"], row["n_lines"])
        for row in parse_printed_table(capsys)
    ]
    assert rows == [("1", "1", "11"), ("1", "2", "11"), ("2", "1", "11")]


@pytest.mark.parametrize(("command", "rows"), [("holdout", 1), ("scaling", 5)])
def test_report_commands(ratings_file, capsys, command, rows):
    assert main([command, ratings_file, *QUICK_FIT_ARGS]) == 0
    assert [float(row["mse"]) < 1e-20 for row in parse_printed_table(capsys)] == [
        True
    ] * rows


@pytest.mark.parametrize("command", ["load", "ingest", "subsets"])
def test_commands_that_write_ratings(ratings_file, tmp_path, capsys, command):
    assert main([command, ratings_file, str(tmp_path / "out")]) == 0
    assert parse_printed_table(capsys)[-1]["count"] == "10"


def test_fit(spark, ratings_file, tmp_path, capsys):
    assert main(["fit", ratings_file, str(tmp_path / "model"), *QUICK_FIT_ARGS]) == 0
    assert parse_printed_table(capsys) == [
        {"side": "item", "count": "2"},
        {"side": "user", "count": "5"},
    ]
    assert load_model(spark, str(tmp_path / "model")).params == AlsParams(1, 0.0, 1)


def test_table_job_accepts_model_parameters(spark, odd, tmp_path):
    options = ["--output", str(tmp_path), "--rank", "2", "--iterations", "1"]
    assert main(["run", "fit_and_save_model", odd.folder, *options]) == 0
    assert load_model(spark, str(tmp_path)).params == AlsParams(rank=2, iterations=1)


def test_predictions(spark, ratings_file, tmp_path):
    assert (
        main(["predictions", ratings_file, str(tmp_path / "out"), *QUICK_FIT_ARGS]) == 0
    )
    assert spark.read.text(str(tmp_path / "out")).count() == 10


def test_strict_mode_fails_on_malformed_line(ratings_file, capsys):
    assert main(["train", ratings_file, "--strict"]) == 1
    assert "'broken'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["train", "in", "--rank", "0"],
        ["train", "in", "--reg", "-1"],
        ["train", "in", "--iterations", "-1"],
        ["train", "in", "--parallelism", "0"],
        ["run", "no_such_job", "in"],
        ["run", "matrix_shape", "in", "--output", "out"],
        ["run", "matrix_shape", "in", "--rank", "3"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_table_job_writes_output_and_result(spark, odd, tmp_path):
    output_path = str(tmp_path / "output")
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "split_ratings",
                odd.folder,
                "--output",
                output_path,
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert read_published(spark, output_path).count() == len(odd.ratings)
    assert spark.read.parquet(result_path).count() == len(odd.ratings)


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        ("cut_nested_subsets", {"tiers", "quarantine"}),
        ("stream_upsert_ratings", {"ratings", "checkpoints"}),
    ],
)
def test_job_writes_all_artifacts_to_output_dir(spark, odd, tmp_path, job, stored):
    assert main(["run", job, odd.folder, "--output", str(tmp_path)]) == 0
    assert {path.name for path in tmp_path.iterdir()} == stored


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    assert set(table_jobs()) <= set(capsys.readouterr().out.split())
