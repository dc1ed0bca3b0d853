"""Jobs on a file or folder of ``user,item,rating,ts`` lines.

Every job scans the text once, drops headers, and writes malformed lines with their line numbers to
a quarantine table. In strict mode, the job then fails if any were found.
"""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, broadcast, col, count, lit, xxhash64

from tastegrid.model import PAIR_KEY, RATING_COLUMNS, AlsParams, Model
from tastegrid.operators.als import (
    Fit,
    RatingMatrix,
    Trial,
    fit_als,
    fit_and_evaluate,
    open_matrix,
)
from tastegrid.operators.parsing import (
    find_malformed_lines,
    count_lines,
    build_file_report,
    classify_lines,
    repair_lines,
)
from tastegrid.operators.scoring import (
    expand_pairs,
    join_actual_predicted,
    preview_predictions,
)
from tastegrid.operators.splits import user_prefix_subsets
from tastegrid.operators.tuning import holdout_errors, subset_errors
from tastegrid.sources import text
from tastegrid.sources.models import load_model_from_version, save_model
from tastegrid.sources.storage import Folder, ScratchTable, cut_lineage, new_folder
from tastegrid.sources.versions import publish

_log = logging.getLogger(__name__)

# Marker file in a repair job's output folder that stores the checksum of the input lines.
_INPUT_CHECKSUM = "_input_checksum"


class BadLineError(ValueError):
    """Raised when a strict load finds a line that is neither a valid rating nor the header."""


@dataclass(frozen=True)
class RatingFiles:
    """Ratings text files and the options for handling malformed lines. Files are read lazily.

    Attributes:
        spark: The Spark session.
        path: A file, a folder or a glob.
        quarantine: Output path for malformed lines. Defaults to a new folder in shared storage.
        strict: Whether to fail if the input contains a malformed line.
        partitions: Minimum partition count for the text scan, and the partition count for a
            basic ALS fit.
    """

    spark: SparkSession
    path: str
    quarantine: str | None = None
    strict: bool = False
    partitions: int | None = None

    @cached_property
    def _judged(self) -> DataFrame:
        """All input lines, parsed, classified and materialized in shared storage."""
        with text.min_scan_partitions(self.spark, self.partitions):
            return ScratchTable(
                classify_lines(text.scan_lines(self.spark, self.path))
            ).rows

    def _numbered(self) -> DataFrame:
        return text.number_lines(self._judged, only=col("kind") == "bad")

    def count_lines(self) -> DataFrame:
        """Return one row with ``n_lines``, which includes headers and malformed lines."""
        return count_lines(self._judged)

    def validate(self) -> DataFrame:
        """Count each file's lines by kind, and report where a strict load would fail."""
        return build_file_report(self._numbered())

    def read(self) -> DataFrame:
        """Eagerly quarantine malformed lines and return the valid ratings."""
        lines = (
            self._numbered()
            .filter("kind = 'bad'")
            .select("file_name", "line_no", "raw_line")
        )
        quarantine = self.quarantine or new_folder(self.spark, "quarantine")
        if (
            bad_line := publish(find_malformed_lines(lines), quarantine)
            .orderBy("file_name", "line_no")
            .first()
        ):
            message = f"{bad_line.file_name} has a bad line {bad_line.line_no} ({bad_line.reason}): {bad_line.raw_line!r}"
            if self.strict:
                raise BadLineError(f"{message}; all bad lines are in {quarantine}")
            _log.warning("Skipping bad lines; they are in %s", quarantine)
        return self._judged.filter("kind = 'rating'").select(*RATING_COLUMNS)


def load(files: RatingFiles, table: str) -> DataFrame:
    """Publish the ratings as a typed table. A rerun replaces the table."""
    return publish(files.read(), table)


def repair_files(
    spark: SparkSession, path: str, output: str, partitions: int | None = None
) -> DataFrame:
    """Normalize delimiters, quoting and extra headers so that the files pass a strict load.

    Ratings are written to ``<output>/ratings`` as text, partitioned by input file. Unrepairable
    lines are written to the Parquet table ``<output>/quarantine``. Each write is atomic, and a
    rerun writes only the missing outputs. Raises ValueError if the folder contains unrelated data.

    Args:
        spark: The Spark session.
        path: A file, a folder or a glob.
        output: A new or empty folder, or the output folder of a previous run on the same input.
        partitions: Minimum partition count for the text scan.

    Returns:
        Each line's ``file_name``, 1-based ``position``, ``status`` and four rating fields; see
        :func:`~tastegrid.operators.parsing.repair_lines`.
    """
    with text.min_scan_partitions(spark, partitions):
        classified = ScratchTable(repair_lines(text.scan_lines(spark, path))).rows
    lines = text.number_lines(classified).withColumnRenamed("line_no", "position")
    folder = _claim_output_folder(Folder(spark, output), lines)

    is_malformed = col("status") == "bad"
    lines_with_source = text.number_lines(classified, only=is_malformed)
    ratings = lines_with_source.filter("status IN ('valid', 'repaired')")
    malformed = lines_with_source.filter(is_malformed).selectExpr(
        "file_name", "line_no AS position", "raw_line", "reason"
    )
    folder.write_once("quarantine", malformed.write.parquet)
    folder.write_once(
        "ratings",
        lambda staging_path: text.write_ratings(ratings, staging_path, ["file_name"]),
    )
    return lines.select("file_name", "position", "status", *RATING_COLUMNS)


def _claim_output_folder(folder: Folder, lines: DataFrame) -> Folder:
    """Write the input checksum to an empty folder, or verify that the stored checksum matches."""
    n_lines, digest = lines.agg(count("*"), bit_xor(xxhash64("*"))).first()
    checksum = f"{n_lines} lines, hash {digest}"
    if folder.has(_INPUT_CHECKSUM):
        if folder.read_text(_INPUT_CHECKSUM) != checksum:
            raise ValueError(
                f"{folder.path} holds the repair of other lines; name a new folder"
            )
    elif all(name.startswith("_") for name in folder.names()):
        folder.write_text(_INPUT_CHECKSUM, checksum)
    else:
        raise ValueError(f"{folder.path} is not empty; name a new folder")
    return folder


def write_subsets(files: RatingFiles, output: str, tiers: int = 5) -> DataFrame:
    """Append each nested subset to ``<output>/tier=<n>`` as text and return all stored rows."""
    text.write_ratings(user_prefix_subsets(files.read(), tiers), output, ["tier"])
    written = text.read_written_ratings(files.spark, output, ["tier int"])
    return written.select("tier", *RATING_COLUMNS)


def train(files: RatingFiles, params: AlsParams = AlsParams()) -> DataFrame:
    """Train on all ratings and return the training error as a single row."""
    return fit_and_evaluate(files.read(), params, partitions=files.partitions)


def train_and_save_model(
    files: RatingFiles, output: str, params: AlsParams = AlsParams()
) -> Model:
    """Train on all ratings and save the model as the latest version under ``output``."""
    model = fit_als(files.read(), params, partitions=files.partitions)
    return load_model_from_version(save_model(model, output))


def train_with_holdout(
    files: RatingFiles, params: AlsParams = AlsParams()
) -> DataFrame:
    """Fit on the train split and report the error per split."""
    return holdout_errors(files.read(), [params]).drop("grid_index")


def train_on_subsets(files: RatingFiles, params: AlsParams = AlsParams()) -> DataFrame:
    """Train a separate model on each nested subset and report subset size and training error."""
    return subset_errors(files.read(), params)


def _get_predictions(matrix: RatingMatrix, fits: list[Fit]) -> DataFrame:
    return matrix.scored_cells(fits).select(
        *PAIR_KEY, "prediction", col("n").alias("copies")
    )


def train_and_preview(
    files: RatingFiles, params: AlsParams = AlsParams(), n: int = 100
) -> DataFrame:
    """Train on all ratings and return the first ``n`` actual and predicted ratings.

    Each row also includes ``n_lines``, the total input line count, and the overall ``mse``.
    """
    ratings = files.read()
    with open_matrix(ratings, [Trial(params)], partitions=files.partitions) as matrix:
        fits = matrix.finish(matrix.start())
        # Every user-item pair yields at least one row, so the first n pairs cover the first n rows.
        first_pairs = cut_lineage(
            _get_predictions(matrix, fits).orderBy(*PAIR_KEY).limit(n)
        )
        totals = matrix.errors(fits).first()
    matched_ratings = ratings.join(broadcast(first_pairs), PAIR_KEY, "left_semi")
    mse = totals and totals.pair_squared_error / totals.n_pairs
    return preview_predictions(
        join_actual_predicted(matched_ratings, first_pairs), n
    ).withColumns(
        {"n_lines": files.count_lines().scalar(), "mse": lit(mse).cast("double")}
    )


def train_and_save_predictions(
    files: RatingFiles, output: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Train on all ratings, write them with predictions to a new text folder, and read it back."""
    ratings = files.read()
    with open_matrix(ratings, [Trial(params)], partitions=files.partitions) as matrix:
        predictions = _get_predictions(matrix, matrix.finish(matrix.start()))
        text.write_predictions(
            expand_pairs(join_actual_predicted(ratings, predictions)), output
        )
    return text.read_predictions(files.spark, output)
