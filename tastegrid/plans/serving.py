"""Jobs that generate predictions, recommendations and nearest neighbours from a model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import PAIR_KEY, AlsParams
from tastegrid.operators import corating, recommend, scoring, segments, similarity
from tastegrid.operators.als import fit_als
from tastegrid.plans.common import CLEANED_TABLES_SQL, DOT_SQL, resolve_output_folder
from tastegrid.sources.storage import cut_lineage
from tastegrid.sources.tables import STORED_RANK, TableReader
from tastegrid.sources.versions import publish


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the stored model. Unknown users or items get a null prediction."""
    tables = TableReader(spark, data_dir)
    return scoring.predict(
        tables.model(), tables.raw("score_requests").drop("asked_at")
    )


REQUEST_PREDICTIONS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT request_id, user_id, item_id, {DOT_SQL} AS prediction
FROM score_requests LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""


def score_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every catalogue item for each target user present in the stored model."""
    tables = TableReader(spark, data_dir)
    return scoring.score_all_items(tables.model(), tables.raw("target_users"))


CATALOGUE_SCORES_SQL = f"""{CLEANED_TABLES_SQL}
SELECT user_id, item_id, {DOT_SQL} AS prediction
FROM users, items WHERE user_id IN (SELECT user_id FROM target_users)
"""


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items by predicted rating, including already rated items."""
    return recommend.recommend_items(TableReader(spark, data_dir).model())


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10 items, with a target recall of 95%."""
    return recommend.recommend_items(TableReader(spark, data_dir).model(), recall=0.95)


def recommend_unseen_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each user's top 10 unrated items, replacing the previous recommendations."""
    tables = TableReader(spark, data_dir)
    recommendations = recommend.recommend_items(tables.model(), seen=tables.ratings())
    return publish(recommendations, resolve_output_folder(spark, output))


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train on the history and publish the top 10 unrated items for each target user with ratings.

    Scores are compared to six decimals so floating-point noise from training cannot affect ranking.
    """
    tables = TableReader(spark, data_dir)
    ratings = tables.ratings()
    target_users = tables.raw("target_users")
    model = fit_als(ratings, params, allow_empty=True)
    recommendations = recommend.recommend_items(
        model, seen=ratings, users=target_users, decimals=6
    )
    return publish(recommendations, resolve_output_folder(spark, output))


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 100 users by predicted rating, excluding users who have rated it."""
    tables = TableReader(spark, data_dir)
    return recommend.recommend_users(tables.model(), seen=tables.ratings())


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated items to each new user in the feed by fold-in, without retraining."""
    tables = TableReader(spark, data_dir)
    model = tables.model()
    new_user_ratings = recommend.filter_unknown_users(
        tables.new_ratings(), model.user_factors
    )
    return recommend.recommend_by_fold_in(model, cut_lineage(new_user_ratings))


def recommend_to_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular unrated items to each user missing from the stored model."""
    tables = TableReader(spark, data_dir)
    all_ratings = tables.ratings().union(tables.deliveries())
    cold_user_ratings = recommend.filter_unknown_users(
        all_ratings, tables.model().user_factors
    )
    return recommend.recommend_popular(all_ratings, cold_user_ratings)


POPULAR_LISTS_SQL = f"""{CLEANED_TABLES_SQL},
pool AS (SELECT user_id, item_id FROM kept UNION SELECT user_id, item_id FROM events),
cold AS (SELECT DISTINCT user_id FROM pool ANTI JOIN users USING (user_id)),
popular AS (SELECT item_id, count(*) AS n_raters FROM pool GROUP BY item_id)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, item_id))::INT AS place,
    item_id, n_raters
FROM (SELECT * FROM cold, popular) ANTI JOIN pool USING (user_id, item_id) QUALIFY place <= 10
"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated items that contribute most to each request's prediction."""
    tables = TableReader(spark, data_dir)
    requests = tables.raw("score_requests").drop("asked_at")
    explanations = recommend.explain_predictions(
        requests, tables.ratings(), tables.model().item_factors
    )
    return explanations.drop(*PAIR_KEY)


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of the stored factors."""
    item_factors = TableReader(spark, data_dir).model().item_factors
    return similarity.nearest_by_cosine(item_factors, "item", STORED_RANK)


def similar_items_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbours by rating cosine similarity, with 3+ common raters."""
    return corating.similar_items_by_ratings(TableReader(spark, data_dir).ratings())


CORATED_ITEMS_SQL = f"""{CLEANED_TABLES_SQL},
latest AS (SELECT user_id, item_id, max((ts, rating))[2] AS rating FROM kept GROUP BY ALL),
entries AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS length
    FROM latest QUALIFY length > 0
), pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common,
        sum(a.rating * b.rating) / any_value(a.length * b.length) AS cosine
    FROM entries AS a JOIN entries AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT item_id, (row_number() OVER best)::INT AS place, similar_item_id, n_common, cosine
FROM pairs WINDOW best AS (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, similar_item_id)
QUALIFY place <= 10
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours, avoiding an all-pairs comparison."""
    user_factors = TableReader(spark, data_dir).model().user_factors
    return similarity.approx_nearest_by_cosine(user_factors, "user", STORED_RANK)


def learn_taste_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into 16 taste segments, publish the centroids, and return the assignments."""
    user_factors = TableReader(spark, data_dir).model().user_factors
    assignments, centroids = segments.cluster_users(user_factors, STORED_RANK)
    publish(centroids, resolve_output_folder(spark, output))
    return assignments
