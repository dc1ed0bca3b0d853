"""Jobs that evaluate the stored model and its recommendations, and detect rating abuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.operators import attacks, baselines, list_metrics, metrics
from tastegrid.operators.factors import get_latest_updates
from tastegrid.operators.recommend import recommend_items
from tastegrid.operators.scoring import predict
from tastegrid.operators.splits import split_ratings
from tastegrid.plans.common import CLEANED_TABLES_SQL, DOT_SQL
from tastegrid.sources.tables import STORED_RANK, TableReader


def _scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return predict(tables.model(), tables.ratings())


def stored_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's coverage and error, one row each for the history and the feed."""
    tables = TableReader(spark, data_dir)
    model = tables.model()

    def summarize_errors(source: str, ratings: DataFrame) -> DataFrame:
        errors = metrics.error_summary(predict(model, ratings))
        return errors.select(lit(source).alias("source"), "*")

    return summarize_errors("ratings", tables.ratings()).union(
        summarize_errors("rating_feed", tables.new_ratings())
    )


MODEL_ERROR_SQL = f"""{CLEANED_TABLES_SQL},
errors AS (
    SELECT 'ratings' AS source, rating, error FROM scored
    UNION ALL SELECT 'rating_feed', rating, rating - {DOT_SQL}
    FROM events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
SELECT source, count(rating) AS n_ratings, count(error) AS n_scored, avg(error * error) AS mse,
    sqrt(mse) AS rmse, avg(abs(error)) AS mae
FROM (VALUES ('ratings'), ('rating_feed')) AS sources(source) LEFT JOIN errors USING (source)
GROUP BY source
"""


def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's MSE and mean signed error for each item."""
    return metrics.error_by_item(_scored_history(spark, data_dir))


ITEM_ERROR_SQL = f"""{CLEANED_TABLES_SQL}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating, count(error) AS n_scored,
    avg(error) AS mean_error, avg(error * error) AS mse
FROM scored GROUP BY item_id
"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's error by ratings per user, in power-of-two buckets."""
    return metrics.error_by_user_activity(_scored_history(spark, data_dir))


ACTIVITY_ERROR_SQL = f"""{CLEANED_TABLES_SQL},
raters AS (
    SELECT count(*) AS n, count(error) AS hits, sum(error * error) AS squares
    FROM scored GROUP BY user_id
)
SELECT (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS n_users, sum(n)::BIGINT AS n_ratings,
    sum(hits)::BIGINT AS n_scored, sum(squares) / sum(hits) AS mse,
    avg(squares / hits) AS mean_user_mse
FROM raters GROUP BY band
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted ratings by half-star bin, including out-of-range predictions."""
    return metrics.calibration(_scored_history(spark, data_dir))


CALIBRATION_SQL = f"""{CLEANED_TABLES_SQL}
SELECT least(greatest(floor(2 * prediction + 0.5), 0), 11)::INT AS half_stars,
    count(*) AS n_ratings, avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
    avg(error * error) AS mse
FROM scored WHERE prediction IS NOT NULL GROUP BY half_stars
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail of the stored model's absolute error with a mergeable sketch."""
    return metrics.error_quantiles(_scored_history(spark, data_dir))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split errors of the global mean, item bias, and item plus user bias baselines."""
    return baselines.baseline_errors(
        split_ratings(TableReader(spark, data_dir).ratings())
    )


BASELINE_ERRORS_SQL = f"""{CLEANED_TABLES_SQL},
after_mean AS (
    SELECT *, rating - avg(rating) FILTER (split = 'train') OVER () AS mean FROM labelled
), after_item AS (
    SELECT *, mean - coalesce(sum(mean) FILTER (split = 'train') OVER own, 0)
        / (count(*) FILTER (split = 'train') OVER own + 10) AS item
    FROM after_mean WINDOW own AS (PARTITION BY item_id)
), after_user AS (
    SELECT *, item - coalesce(sum(item) FILTER (split = 'train') OVER own, 0)
        / (count(*) FILTER (split = 'train') OVER own + 10) AS item_user
    FROM after_item WINDOW own AS (PARTITION BY user_id)
)
SELECT baseline, split, count(*) AS n_ratings, avg(error * error) AS mse
FROM after_user UNPIVOT (error FOR baseline IN (mean, item, item_user)) GROUP BY ALL
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest top-10 recommendations of unrated items against later ratings of 4 or higher."""
    tables = TableReader(spark, data_dir)
    return list_metrics.backtest(tables.model(), tables.ratings(), tables.deliveries())


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's top-10 appearances, first-place rankings and raters."""
    tables = TableReader(spark, data_dir)
    model = tables.model()
    return list_metrics.item_exposure(
        recommend_items(model), model.item_factors, tables.ratings()
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each user's top 10 would change if pending factor updates were merged."""
    tables = TableReader(spark, data_dir)
    updates = get_latest_updates(tables.raw("user_factor_updates"), STORED_RANK)
    return list_metrics.churn(tables.model(), updates)


def detect_rating_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with repeated ratings of one item, rating bursts, or high prediction error."""
    return attacks.find_suspicious_accounts(_scored_history(spark, data_dir))


SUSPICIOUS_ACCOUNTS_SQL = f"""{CLEANED_TABLES_SQL},
repeats AS (
    SELECT user_id, count(*) AS max_repeats, item_id AS most_rated_item_id
    FROM kept GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max_repeats DESC, item_id) = 1
), windows AS (
    SELECT user_id, unnest([floor(ts / 30) - 1, floor(ts / 30)]) AS start FROM kept
), bursts AS (
    SELECT user_id, max(n) AS max_burst
    FROM (SELECT user_id, count(*) AS n FROM windows GROUP BY user_id, start) GROUP BY user_id
), errors AS (
    SELECT user_id, count(*) AS n_ratings, count(error) AS n_scored, avg(error * error) AS mse
    FROM scored GROUP BY user_id
)
SELECT * FROM (
    SELECT user_id, n_ratings, max_repeats, most_rated_item_id, n_scored, mse, max_burst,
        max_repeats >= 5 AS repeated, max_burst >= 30 AS bursty,
        n_scored >= 5 AND mse > 5 * avg(mse) FILTER (n_scored >= 5) OVER () AS badly_predicted
    FROM errors JOIN repeats USING (user_id) JOIN bursts USING (user_id)
) WHERE repeated OR bursty OR badly_predicted
"""
