"""Spark session helpers for tests."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tastegrid.settings import BROADCAST_BYTES, GROUP_ROWS
from tastegrid.sources.storage import shared_folder, create_local_table
from tastegrid.sources.tables import SCHEMAS

# Force the large-data code paths: disable broadcasts and treat 48 rows as too many for one task.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: 0,
    GROUP_ROWS: 48,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named table."""
    return create_local_table(spark, list(rows), SCHEMAS[name])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the checkpoints and scratch tables currently in shared storage."""
    return set(Path(shared_folder(spark).removeprefix("file:")).iterdir())
