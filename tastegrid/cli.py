"""The command line: the jobs on text files, and any job on a folder of tables by its name."""

import argparse
import inspect
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import AlsParams
from tastegrid.plans import (
    archive,
    backfills,
    evaluation,
    files,
    preparation,
    serving,
    steps,
    training,
    upkeep,
    vectors,
)
from tastegrid.sources.text import min_scan_partitions
from tastegrid.streaming.ingest import ingest_files, read_ingested_ratings
from tastegrid.streaming.replay import await_all

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that run on a folder of tables, by name."""
    modules = (
        archive,
        preparation,
        vectors,
        training,
        serving,
        evaluation,
        upkeep,
        backfills,
        steps,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _get_rating_files(
    spark: SparkSession, args: argparse.Namespace
) -> files.RatingFiles:
    return files.RatingFiles(
        spark, args.input, args.quarantine, args.strict, args.parallelism
    )


def _validate(spark, args):
    """Count the lines of text files by kind, and locate the first bad one of each."""
    report = files.RatingFiles(
        spark, args.input, partitions=args.parallelism
    ).validate()
    return report.orderBy("accepted", "file_name")


def _repair(spark, args):
    """Rewrite text files with other separators, quotes or stray headers for a strict load."""
    lines = files.repair_files(spark, args.input, args.output, args.parallelism)
    return lines.groupBy("status").count().orderBy("status")


def _load(spark, args):
    """Load text files into a typed table."""
    return files.load(_get_rating_files(spark, args), args.output).groupBy().count()


def _subsets(spark, args):
    """Append nested subsets by user id range to a folder each."""
    written = files.write_subsets(
        _get_rating_files(spark, args), args.output, args.tiers
    )
    return written.groupBy("tier").count().orderBy("tier")


def _train(spark, args):
    """Fit text files and report the training error."""
    return files.train(_get_rating_files(spark, args), args.params)


def _fit(spark, args):
    """Fit text files and save the model."""
    saved = files.train_and_save_model(
        _get_rating_files(spark, args), args.output, args.params
    )
    return saved.as_table().groupBy("side").count().orderBy("side")


def _preview(spark, args):
    """Fit text files and show actual beside predicted ratings."""
    return files.train_and_preview(
        _get_rating_files(spark, args), args.params, args.rows
    )


def _predictions(spark, args):
    """Fit text files and save every rating beside its prediction."""
    return files.train_and_save_predictions(
        _get_rating_files(spark, args), args.output, args.params
    )


def _holdout(spark, args):
    """Fit the train split of text files and report each split's error."""
    return files.train_with_holdout(_get_rating_files(spark, args), args.params)


def _scaling(spark, args):
    """Fit each nested subset of text files."""
    return files.train_on_subsets(_get_rating_files(spark, args), args.params).orderBy(
        "tier"
    )


def _ingest(spark, args):
    """Append the text files that have landed since the last run to a typed table."""
    with min_scan_partitions(spark, args.parallelism):
        queries = ingest_files(spark, args.input, args.output)
    await_all(queries)
    return read_ingested_ratings(spark, args.output).groupBy().count()


def _run(spark, args):
    """Run a job on a folder of tables."""
    result = table_jobs()[args.job](spark, args.data_dir, **_get_job_options(args))
    if not args.result:
        return result
    result.write.parquet(args.result)
    return spark.read.parquet(args.result)


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    """The keyword arguments for a table job that were given on the command line."""
    given = {
        "output": args.output,
        "params": args.params if args.params != AlsParams() else None,
    }
    return {name: value for name, value in given.items() if value}


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *parents: argparse.ArgumentParser, **options):
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=_get_help_summary(run), parents=parents, **options
        )
        added.add_argument(
            "--rows", type=_positive, default=100, help="result rows to show"
        )
        added.set_defaults(run=run)
        return added

    source, scan, target, model = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument("input", help="a file or folder of user,item,rating,ts lines")
    scan.add_argument(
        "--parallelism", type=_positive, help="tasks for the scan and a plain fit"
    )
    lines = argparse.ArgumentParser(add_help=False, parents=[scan])
    lines.add_argument("--quarantine", help="the table for bad lines")
    lines.add_argument(
        "--strict", action="store_true", help="fail if there is a bad line"
    )
    target.add_argument("output", help="the folder to write to")
    model.add_argument("--rank", type=int, default=AlsParams.rank)
    model.add_argument("--reg", "--lambda", type=float, default=AlsParams.reg)
    model.add_argument("--iterations", type=int, default=AlsParams.iterations)
    model.add_argument("--seed", type=int, default=AlsParams.seed)

    command(_validate, source, scan)
    command(_repair, source, scan, target)
    command(_load, source, lines, target)
    command(_ingest, source, scan, target)
    command(_subsets, source, lines, target).add_argument(
        "--tiers", type=_positive, default=5
    )
    command(_train, source, lines, model)
    command(_fit, source, lines, target, model)
    command(_preview, source, lines, model)
    command(_predictions, source, lines, target, model)
    command(_holdout, source, lines, model)
    command(_scaling, source, lines, model)

    listing = "\n".join(
        f"  {name}\n      {_get_help_summary(job)}"
        for name, job in table_jobs().items()
    )
    run = command(
        _run,
        model,
        epilog=f"jobs of %(prog)s:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=table_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder that holds the tables")
    run.add_argument("--output", help="the folder for what the job stores")
    run.add_argument("--result", help="a new Parquet folder for the job's whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its result and how long it took, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "rank" in args:
        try:
            args.params = AlsParams(args.rank, args.reg, args.iterations, args.seed)
        except ValueError as error:
            parser.error(str(error))
    if "job" in args:
        accepted = inspect.signature(table_jobs()[args.job]).parameters
        for name in _get_job_options(args).keys() - accepted:
            parser.error(f"{args.job} takes no {name}")

    started = time.monotonic()
    spark = SparkSession.builder.appName("tastegrid").getOrCreate()
    try:
        args.run(spark, args).show(args.rows, truncate=False)
    except ValueError as error:
        print(f"tastegrid: {error}", file=sys.stderr)
        return 1
    print(f"Finished in {time.monotonic() - started:.1f} s")
    return 0
