"""Maintenance jobs for the stored model: auditing, rank reduction and user erasure."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.audit import audit_factors
from tastegrid.operators.erasure import UserErasure
from tastegrid.operators.reduction import error_by_rank, order_components
from tastegrid.plans.common import CLEANED_TABLES_SQL, resolve_output_folder
from tastegrid.sources.models import load_model_from_version, save_model
from tastegrid.sources.storage import cut_lineage
from tastegrid.sources.tables import STORED_RANK, TableReader, VersionTableReader
from tastegrid.sources.versions import VersionStore

# Typed tables that contain user-level data.
PERSONAL_DATA_TABLES = (
    "ratings",
    "rating_feed",
    "score_requests",
    "user_factors",
    "user_factor_updates",
)


def audit_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, invalid, all-zero and duplicate vectors, and count the ratings each affects."""
    tables = TableReader(spark, data_dir)
    user_factors = tables.raw("user_factors")
    item_factors = tables.raw("item_factors")
    return audit_factors(user_factors, item_factors, tables.ratings(), STORED_RANK)


VECTOR_AUDIT_SQL = f"""{CLEANED_TABLES_SQL},
rated AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM kept GROUP BY ALL
    UNION ALL SELECT 'item', item_id, count(*) FROM kept GROUP BY ALL
), vectors AS (
    SELECT 'user' AS side, user_id AS id, features FROM user_factors
    UNION ALL SELECT 'item', item_id, features FROM item_factors
), checked AS (
    SELECT side, id, min(id) OVER equal AS least_id, CASE
        WHEN features IS NULL THEN 'null_vector'
        WHEN len(features) <> 10 THEN 'wrong_length'
        WHEN len(list_filter(features, lambda x: isfinite(x))) < 10 THEN 'not_finite'
        WHEN len(list_filter(features, lambda x: x = 0)) = 10 THEN 'all_zero'
        WHEN count(*) OVER equal > 1 THEN 'duplicate' ELSE 'ok' END AS found
    FROM vectors WINDOW equal AS (PARTITION BY side, features)
)
SELECT side, id, coalesce(n, 0) AS n_ratings, coalesce(found, 'missing') AS status,
    if(found = 'duplicate', least_id, NULL) AS first_id
FROM checked FULL JOIN rated USING (side, id)
"""


def reduce_model_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the stored model with its dominant components first, and report the error per rank.

    Use the report to choose a rank, then apply ``reduction.truncate`` to the saved model.
    """
    tables = TableReader(spark, data_dir)
    ordered = order_components(tables.model())
    saved_version = save_model(
        ordered.model,
        resolve_output_folder(spark, output),
        kept_shares=ordered.kept_shares,
    )
    return error_by_rank(
        ordered._replace(model=load_model_from_version(saved_version)), tables.ratings()
    )


def erase_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables without the users in ``target_users``, and recompute affected item factors.

    :data:`PERSONAL_DATA_TABLES` and ``item_factors`` are committed as one atomic version under
    ``output``, so readers never see a partial erasure and an interrupted run is safe to retry. If
    ``output`` already has a version, the job uses it as input and writes nothing if it contains no
    target users. The input and earlier versions retain the users' data until they are expired.

    Returns the outcome of this run for each item's vector.
    """
    input_tables = TableReader(spark, data_dir)
    store = VersionStore(spark, resolve_output_folder(spark, output))
    erasure = UserErasure(input_tables.raw("target_users"))
    tables = VersionTableReader(store.get()) if store.last_number() else input_tables
    model = replace(tables.model(), item_factors=tables.raw("item_factors"))
    revised_items = cut_lineage(erasure.revise_items(model, tables.ratings()))

    personal_tables = {name: tables.raw(name) for name in PERSONAL_DATA_TABLES}
    if tables is input_tables or not all(
        erasure.erased(df).isEmpty() for df in personal_tables.values()
    ):
        filtered_tables = {
            name: erasure.remaining(df) for name, df in personal_tables.items()
        }
        item_factors = revised_items.filter("outcome <> 'removed'").select(
            "item_id", "features"
        )
        store.add({**filtered_tables, "item_factors": item_factors})
    return revised_items
