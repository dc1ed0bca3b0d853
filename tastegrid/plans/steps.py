"""Individual training stages, run standalone on full tables for inspection or benchmarking."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import PAIR_KEY, AlsParams
from tastegrid.operators import (
    als,
    factors,
    metrics,
    parsing,
    profile,
    scoring,
    splits,
    tuning,
)
from tastegrid.operators.least_squares import update_item_factors
from tastegrid.plans.archive import unpack
from tastegrid.plans.common import (
    CLEANED_TABLES_SQL,
    PARSED_LINES_SQL,
    resolve_output_folder,
)
from tastegrid.sources import text
from tastegrid.sources.tables import TableReader


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text lines of the unpacked archive, each with its source file name."""
    return text.read_lines(spark, unpack(spark, data_dir).path).drop("line_no")


FILE_LINES_SQL = "SELECT file_name, raw_line FROM rating_lines"


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived lines, including headers and malformed lines."""
    return parsing.count_lines(TableReader(spark, data_dir).raw("rating_lines"))


LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM rating_lines"


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out archived lines that exactly match the header."""
    return parsing.drop_header(TableReader(spark, data_dir).raw("rating_lines"))


HEADERLESS_LINES_SQL = f"""{PARSED_LINES_SQL}
SELECT file_name, line_no, raw_line FROM fields WHERE NOT is_header
"""


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived ratings, keeping the source file name and line number of each."""
    return parsing.parse_ratings(
        TableReader(spark, data_dir).raw("rating_lines"), strict=False
    )


RATINGS_WITH_SOURCE_SQL = f"{PARSED_LINES_SQL} SELECT * FROM parsed"


def with_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bucket used to assign splits: the signed last digit of each rating's timestamp."""
    return splits.with_time_bucket(TableReader(spark, data_dir).ratings())


TIME_BUCKETS_SQL = f"{CLEANED_TABLES_SQL} SELECT * EXCLUDE (split) FROM labelled"


def id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum user and item ids, and the array sizes needed to index by them."""
    return profile.id_bounds(TableReader(spark, data_dir).ratings())


ID_BOUNDS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT max(user_id) AS max_user, max(item_id) AS max_item,
    try_cast(max_user::HUGEINT + 1 AS BIGINT) AS user_slots,
    try_cast(max_item::HUGEINT + 1 AS BIGINT) AS item_slots
FROM kept
"""


def user_prefix_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five nested subsets of the rating history by user id range."""
    return splits.user_prefix_subsets(TableReader(spark, data_dir).ratings())


HISTORY_SUBSETS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT tier::INT AS tier, kept.*
FROM kept JOIN range(1, 6) AS tiers(tier)
    ON user_id::DOUBLE <= (SELECT max(user_id) FROM kept) * (tier / 5::DOUBLE)
"""


def write_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the rating history as text files partitioned by split, and read them back."""
    output = resolve_output_folder(spark, output)
    text.write_ratings(
        splits.split_ratings(TableReader(spark, data_dir).ratings()), output, ["split"]
    )
    return text.read_written_ratings(spark, output, ["split string"])


EXPORTED_SPLITS_SQL = f"{CLEANED_TABLES_SQL} SELECT * EXCLUDE (bucket) FROM labelled"


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the archived ratings as the main job does, returning ``(side, id, features)``."""
    return als.fit_als(parse_ratings(spark, data_dir), AlsParams()).as_table()


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters with the lowest validation error on the archived ratings."""
    grid_results = tuning.grid_search(
        parse_ratings(spark, data_dir), tuning.parameter_grid()
    )
    return tuning.best_params(grid_results)


def merge_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one ALS half-step into the stored item factors, leaving unsolved items unchanged."""
    tables = TableReader(spark, data_dir)
    model = tables.model()
    updated_factors = update_item_factors(tables.ratings(), model.user_factors).drop(
        "n_ratings"
    )
    return factors.merge_factors(
        model.item_factors, updated_factors, "item", insert=False
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history with the stored model. Unknown users or items get a null prediction."""
    tables = TableReader(spark, data_dir)
    return scoring.predict(tables.model(), tables.ratings())


HISTORY_PREDICTIONS_SQL = f"{CLEANED_TABLES_SQL} SELECT * EXCLUDE (error) FROM scored"


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ratings the stored model can score with their predictions, and read them back."""
    tables = TableReader(spark, data_dir)
    output = resolve_output_folder(spark, output)
    text.write_predictions(
        scoring.predict(tables.model(), tables.ratings(), "drop"), output
    )
    return text.read_predictions(spark, output)


SAVED_PREDICTIONS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT user_id, item_id, rating, prediction FROM scored WHERE prediction IS NOT NULL
"""


def join_actual_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to their predictions on user and item, counting duplicate rows in ``copies``."""
    tables = TableReader(spark, data_dir)
    ratings = tables.ratings()
    predictions = scoring.predict(tables.model(), ratings.select(*PAIR_KEY), "drop")
    return scoring.join_actual_predicted(ratings, predictions)


_JOINED_SQL = f"""{CLEANED_TABLES_SQL},
joined AS (
    SELECT user_id, item_id, kept.rating, prediction
    FROM kept JOIN scored USING (user_id, item_id) WHERE prediction IS NOT NULL
)"""
COUNTED_PAIRS_SQL = (
    f"{_JOINED_SQL} SELECT *, count(*) AS copies FROM joined GROUP BY ALL"
)


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's MSE as the main job does, giving duplicate pairs extra weight."""
    return metrics.mean_squared_error(join_actual_predicted(spark, data_dir))


PAIR_ERROR_SQL = f"""{_JOINED_SQL}
SELECT count(*) AS n, avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse FROM joined
"""


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 actual ratings with the stored model's predictions."""
    return scoring.preview_predictions(join_actual_predicted(spark, data_dir))


PREVIEW_SQL = f"{_JOINED_SQL} SELECT * FROM joined ORDER BY ALL LIMIT 100"
