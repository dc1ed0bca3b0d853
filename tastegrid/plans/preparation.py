"""Jobs that profile, transform and maintain the rating history."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import SIDES
from tastegrid.operators import cleaning, graph, profile, sparse, splits
from tastegrid.plans.common import CLEANED_TABLES_SQL, resolve_output_folder
from tastegrid.sources.tables import TableReader
from tastegrid.sources.text import read_written_ratings, write_ratings
from tastegrid.sources.versions import publish, read_or_initialize


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the maximum ids and the user-item matrix dimensions and density."""
    return profile.matrix_shape(TableReader(spark, data_dir).raw("ratings"))


MATRIX_SHAPE_SQL = f"""{CLEANED_TABLES_SQL}
SELECT (SELECT count(*) FROM ratings) - count(*) AS n_skipped, count(*) AS n_ratings,
    max(user_id) AS max_user, max(item_id) AS max_item,
    try_cast(max_user::HUGEINT + 1 AS BIGINT) AS user_slots,
    try_cast(max_item::HUGEINT + 1 AS BIGINT) AS item_slots,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT (user_id, item_id)) AS n_cells,
    n_cells / nullif(n_users::DOUBLE * n_items, 0) AS density
FROM kept
"""


def audit_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-item pairs, which carry extra weight in training and error metrics."""
    return profile.find_duplicate_pairs(TableReader(spark, data_dir).ratings())


REPEATED_PAIRS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT user_id, item_id, count(*) AS n_ratings, count(DISTINCT (rating, ts)) AS n_versions,
    min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM kept GROUP BY user_id, item_id HAVING count(*) > 1
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per item, with a total row across all items."""
    return profile.approx_rater_counts(TableReader(spark, data_dir).ratings())


def cold_start_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings by cold-start status, and those whose pair leaks into training."""
    return profile.cold_start_counts(TableReader(spark, data_dir).ratings())


COLD_START_SQL = f"""{CLEANED_TABLES_SQL},
train AS (SELECT DISTINCT user_id, item_id, true AS leaked FROM labelled WHERE split = 'train'),
held AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS has_user,
        item_id IN (SELECT item_id FROM train) AS has_item
    FROM labelled LEFT JOIN train USING (user_id, item_id) WHERE split <> 'train'
)
SELECT split, CASE WHEN has_user AND has_item THEN 'known' WHEN has_item THEN 'new_user'
        WHEN has_user THEN 'new_item' ELSE 'both_new' END AS status,
    count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(leaked) AS n_leaked
FROM held GROUP BY ALL
"""


def split_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish train, validation and test partitions, assigned by the timestamp's last digit."""
    split_df = splits.split_ratings(TableReader(spark, data_dir).ratings())
    return publish(
        split_df, resolve_output_folder(spark, output), partition_by=["split"]
    )


SPLIT_RATINGS_SQL = f"{CLEANED_TABLES_SQL} SELECT * FROM labelled"


def split_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's two most recently rated items for temporal evaluation."""
    return splits.split_by_recency(TableReader(spark, data_dir).ratings())


RECENCY_SPLIT_SQL = f"""{CLEANED_TABLES_SQL},
latest AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY user_id) < 3 THEN 'train'
    WHEN row_number() OVER newest = 1 THEN 'test'
    WHEN row_number() OVER newest = 2 THEN 'validation' ELSE 'train' END AS split
FROM latest WINDOW newest AS (PARTITION BY user_id ORDER BY ts DESC, item_id)
"""


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rating matrix by row: each user's sorted list of items and ratings."""
    return sparse.ratings_by_user(TableReader(spark, data_dir).ratings())


USER_LISTS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT user_id, count(*) AS n_ratings,
    list(struct_pack(item_id, rating) ORDER BY item_id, rating) AS entries
FROM kept GROUP BY user_id
"""


def ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix by column: each item's sorted users and ratings, in blocks of 10,000."""
    return sparse.ratings_by_item(TableReader(spark, data_dir).ratings())


ITEM_LISTS_SQL = f"""{CLEANED_TABLES_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY user_id, rating) - 1 AS position,
        count(*) OVER (PARTITION BY item_id) AS n_ratings
    FROM kept
)
SELECT item_id, (position // 10000)::INT AS block_no, n_ratings,
    list(struct_pack(user_id, rating) ORDER BY position) AS entries
FROM numbered GROUP BY ALL
"""


def compact_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add contiguous user and item indexes to the ratings, and publish both id mappings."""
    ratings, output = TableReader(spark, data_dir).ratings(), resolve_output_folder(
        spark, output
    )
    mappings = (
        publish(sparse.build_id_mapping(ratings, side), f"{output}/{side}s")
        for side in SIDES
    )
    return sparse.with_indexes(ratings, *mappings)


COMPACT_IDS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY item_id) - 1 AS item_index
FROM kept
"""


def prune_sparse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to the 5-core, where each user and item has at least five neighbours."""
    return graph.filter_k_core(TableReader(spark, data_dir).ratings())


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Predictions across them are meaningless."""
    return graph.rating_components(TableReader(spark, data_dir).ratings())


def export_and_append_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the history in the training text format, append the feed, and read it all back."""
    tables = TableReader(spark, data_dir)
    output = resolve_output_folder(spark, output)
    write_ratings(tables.ratings(), output)
    write_ratings(tables.new_ratings(), output)
    return read_written_ratings(spark, output)


EXPORTED_RATINGS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT * FROM kept UNION ALL SELECT user_id, item_id, rating, ts FROM events
"""


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the published current ratings table, initialized from the history.

    ``outcome`` records whether the latest upsert inserted, updated or kept each user-item pair.
    """
    tables = TableReader(spark, data_dir)
    output = resolve_output_folder(spark, output)
    existing_ratings = read_or_initialize(
        cleaning.get_latest_ratings(tables.ratings()), output
    )
    return publish(
        cleaning.upsert_ratings(existing_ratings, tables.deliveries()), output
    )


UPSERTED_RATINGS_SQL = f"""{CLEANED_TABLES_SQL},
pooled AS (
    SELECT *, false AS is_new FROM kept
    UNION ALL SELECT user_id, item_id, rating, ts, true FROM events
)
SELECT user_id, item_id, rating, ts,
    CASE WHEN bool_and(is_new) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
        WHEN is_new THEN 'updated' ELSE 'kept' END AS outcome
FROM pooled
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC, is_new) = 1
"""
