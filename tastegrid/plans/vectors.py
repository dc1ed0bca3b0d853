"""Jobs that initialize, solve and merge user or item factors without a full training run."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import SIDES, id_column, other_side, union_sides
from tastegrid.operators import equations, factors, least_squares
from tastegrid.plans.common import CLEANED_TABLES_SQL, resolve_output_folder
from tastegrid.settings import task_count
from tastegrid.sources.tables import STORED_RANK, TableReader
from tastegrid.sources.versions import publish, read_or_initialize


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic initial factor vector for every user and item with ratings."""
    ratings = TableReader(spark, data_dir).ratings()

    def init_side_factors(side: str) -> DataFrame:
        # Hashing dominates the cost, and Spark would coalesce the small id table into too few tasks.
        ids = ratings.select(id_column(side)).distinct()
        return factors.init_factors(
            ids.repartition(task_count(spark), *ids.columns), side
        )

    return union_sides(*map(init_side_factors, SIDES))


INITIAL_VECTORS_SQL = f"""{CLEANED_TABLES_SQL},
ids AS (SELECT 'user' AS side, user_id AS id FROM kept UNION SELECT 'item', item_id FROM kept)
SELECT side, id, list_transform(range(10), lambda j:
    ('0x' || md5(concat_ws(':', 42, side, id, j))[1:8])::BIGINT / 4294967296) AS features
FROM ids
"""


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's and item's normal equations from the other side's stored factors."""
    tables = TableReader(spark, data_dir)
    ratings, model = tables.ratings(), tables.model()

    def build_side_equations(side: str) -> DataFrame:
        fixed_factors = model.factors(other_side(side))
        return equations.build_normal_equations(
            ratings, fixed_factors, side, STORED_RANK
        )

    return union_sides(*map(build_side_equations, SIDES))


_GRAM_SQL = ", ".join(
    f"sum(x[{a}] * x[{b}])" for a in range(1, 11) for b in range(1, a + 1)
)
_RHS_SQL = ", ".join(f"sum(rating * x[{a}])" for a in range(1, 11))
NORMAL_EQUATIONS_SQL = f"""{CLEANED_TABLES_SQL},
terms AS (
    SELECT 'user' AS side, user_id AS id, rating, v AS x FROM kept JOIN items USING (item_id)
    UNION ALL SELECT 'item', item_id, rating, u FROM kept JOIN users USING (user_id)
)
SELECT side, id, count(*) AS n, [{_GRAM_SQL}] AS gram, [{_RHS_SQL}] AS rhs
FROM terms GROUP BY side, id
"""


def update_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the user factors with the stored item factors held fixed."""
    tables = TableReader(spark, data_dir)
    return least_squares.update_user_factors(
        tables.ratings(), tables.model().item_factors
    )


def update_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the item factors with the stored user factors held fixed."""
    tables = TableReader(spark, data_dir)
    return least_squares.update_item_factors(
        tables.ratings(), tables.model().user_factors
    )


def merge_factor_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid update into ``<output>/user_factors``.

    The table is initialized from the stored factors and records each applied update's ``run_no``.
    Invalid updates are written to ``<output>/quarantine``.
    """
    tables = TableReader(spark, data_dir)
    output = resolve_output_folder(spark, output)
    updates = tables.raw("user_factor_updates")
    path = f"{output}/user_factors"
    publish(factors.find_invalid_factors(updates, STORED_RANK), f"{output}/quarantine")
    existing_factors = read_or_initialize(tables.raw("user_factors"), path)
    return publish(factors.merge_updates(existing_factors, updates, STORED_RANK), path)


MERGED_UPDATES_SQL = f"""{CLEANED_TABLES_SQL}
SELECT user_id, coalesce(new.features, old.features) AS features, run_no
FROM user_factors AS old FULL JOIN newest_updates AS new USING (user_id)
"""


def refresh_touched_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute factors only for users with new ratings, and upsert them into the published table.

    The table is initialized from the stored factors.
    """
    tables = TableReader(spark, data_dir)
    output = resolve_output_folder(spark, output)
    item_factors = tables.model().item_factors
    updated_factors = least_squares.refresh_users(
        tables.ratings(), tables.new_ratings(), item_factors
    )
    existing_factors = read_or_initialize(tables.raw("user_factors"), output)
    merged = factors.merge_factors(existing_factors, updated_factors, "user")
    return publish(
        merged.selectExpr("user_id", "features", "updated AS refreshed"), output
    )
