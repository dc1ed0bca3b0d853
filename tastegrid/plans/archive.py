"""Jobs on ``rating_lines``, the archive of raw ratings text files.

File-based jobs extract the archive to shared storage and run the corresponding job from ``files``.
They write malformed lines to ``<output>/quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import AlsParams
from tastegrid.operators import parsing
from tastegrid.plans import files
from tastegrid.plans.common import PARSED_LINES_SQL, resolve_output_folder
from tastegrid.sources.storage import new_folder
from tastegrid.sources.tables import TableReader
from tastegrid.sources.text import restore_files
from tastegrid.sources.versions import publish


def unpack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> files.RatingFiles:
    """Extract the archived text files to a new folder in shared storage."""
    folder = new_folder(spark, "files")
    restore_files(TableReader(spark, data_dir).raw("rating_lines"), folder)
    return files.RatingFiles(
        spark, folder, f"{resolve_output_folder(spark, output)}/quarantine"
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by kind, and report whether and where a strict load would fail."""
    return parsing.build_file_report(TableReader(spark, data_dir).raw("rating_lines"))


FILE_REPORT_SQL = f"""{PARSED_LINES_SQL}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers,
    count(*) FILTER (reason IS NULL AND NOT is_header) AS n_ratings, count(reason) AS n_bad,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no, n_bad = 0 AS accepted
FROM judged GROUP BY file_name
"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each malformed line with its file name, line number and reason, for later repair."""
    malformed = parsing.find_malformed_lines(
        TableReader(spark, data_dir).raw("rating_lines")
    )
    return publish(malformed, resolve_output_folder(spark, output))


BAD_LINES_SQL = f"""{PARSED_LINES_SQL}
SELECT file_name, line_no, raw_line, reason FROM judged WHERE reason IS NOT NULL
"""


def load_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files into the typed table ``<output>/ratings``, quarantining malformed lines."""
    output = resolve_output_folder(spark, output)
    return files.load(unpack(spark, data_dir, output), f"{output}/ratings")


LOADED_RATINGS_SQL = (
    f"{PARSED_LINES_SQL} SELECT user_id, item_id, rating, ts FROM parsed"
)


def repair_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the repaired files to ``<output>/ratings`` and return the status of every line."""
    return files.repair_files(
        spark, unpack(spark, data_dir).path, resolve_output_folder(spark, output)
    )


REPAIRED_LINES_SQL = r"""
WITH bare AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
        replace(raw_line, chr(65279), '') AS line
    FROM rating_lines
), readings AS (
    SELECT *, 'valid' AS reading,
        list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS texts
    FROM bare
    UNION ALL SELECT *, 'repaired', list_transform(regexp_split_to_array(line, ',|\t|::'),
        lambda x: regexp_replace(trim(x, ' '), '^"(.*)"$', '\1'))
    FROM bare
), typed AS (
    SELECT *, list_transform(texts[1:4], lambda x:
            if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL)) AS numbers,
        CASE WHEN regexp_full_match(texts[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(texts[3] AS DOUBLE) END AS stars,
        numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL AND numbers[4] IS NOT NULL
            AND coalesce(isfinite(stars), false) AS is_rating
    FROM readings
)
SELECT file_name, position, CASE
        WHEN is_rating THEN reading
        WHEN lower(array_to_string(texts, ',')) = 'userid,movieid,rating,timestamp'
            AND strlen(line) = length(line) THEN 'header'
        ELSE 'bad' END AS status,
    if(is_rating, numbers[1], NULL) AS user_id, if(is_rating, numbers[2], NULL) AS item_id,
    if(is_rating, stars, NULL) AS rating, if(is_rating, numbers[4], NULL) AS ts
FROM typed WHERE is_rating OR reading = 'repaired'
QUALIFY row_number() OVER (PARTITION BY file_name, position ORDER BY reading DESC) = 1
"""


def cut_nested_subsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append five nested subsets, defined by user ID range, to ``<output>/tiers`` as text."""
    output = resolve_output_folder(spark, output)
    return files.write_subsets(unpack(spark, data_dir, output), f"{output}/tiers")


NESTED_SUBSETS_SQL = f"""{PARSED_LINES_SQL}
SELECT tier::INT AS tier, user_id, item_id, rating, ts
FROM parsed JOIN range(1, 6) AS tiers(tier)
    ON user_id::DOUBLE <= (SELECT max(user_id) FROM parsed) * (tier / 5::DOUBLE)
"""


def train_and_report_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Run the main job: fit ALS (rank 10, ten iterations by default) and report training error."""
    return files.train(unpack(spark, data_dir, output), params)


def train_count_and_preview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train on the files and return 100 actual and predicted ratings, the line count and MSE."""
    return files.train_and_preview(unpack(spark, data_dir, output), params)


def train_and_save_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train on the files and write actual and predicted ratings to ``<output>/pairs`` as text."""
    output = resolve_output_folder(spark, output)
    rating_files = unpack(spark, data_dir, output)
    return files.train_and_save_predictions(rating_files, f"{output}/pairs", params)


def train_with_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Fit on the files' train split and report the error per split to detect overfitting."""
    return files.train_with_holdout(unpack(spark, data_dir, output), params)


def train_on_each_subset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train on each of the five nested subsets to show how the error varies with user count."""
    return files.train_on_subsets(unpack(spark, data_dir, output), params)
