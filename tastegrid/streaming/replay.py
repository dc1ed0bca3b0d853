"""Backfills that replay stored tables through a streaming job in chunks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, crc32, floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tastegrid.settings import PARTITIONS, batch_bytes, configured, task_count
from tastegrid.sources.storage import Folder, new_folder
from tastegrid.sources.text import restore_files


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class Replay:
    """Splits tables into chunks (deliveries) and moves them to a landing directory one at a time.

    Rows are not modified. The job starts and stops once per delivery, as it would on a schedule,
    and processes a large delivery in as many size-limited micro-batches as needed.
    """

    def __init__(self, spark: SparkSession, num_deliveries: int = 3):
        self._spark = spark
        self._deliveries = num_deliveries
        self._rows = 0
        self._folders: list[tuple[Folder, Folder]] = []

    def table(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Stage ``df`` in equal intervals of ``timestamp_col`` and return it as a stream."""
        seconds = unix_seconds(timestamp_col)
        stats = df.agg(F.min(seconds), F.max(seconds), count("*"))
        min_ts, max_ts, row_count = stats.fillna(0).first()
        self._rows += row_count
        time_bucket = floor(
            (seconds - min_ts) * self._deliveries / (max_ts - min_ts + 1)
        )
        staging_dir, landing_dir = self._add_folders()
        delivery_id = coalesce(time_bucket, lit(0))
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            staging_dir
        )
        reader = self._spark.readStream.option(
            "maxBytesPerTrigger", batch_bytes(self._spark)
        )
        return reader.schema(df.schema).parquet(landing_dir, recursiveFileLookup=True)

    def files(self, lines: DataFrame) -> str:
        """Stage archived lines as text files and return their landing directory."""
        staging_dir, landing_dir = self._add_folders()
        delivery_id = crc32("file_name") % self._deliveries
        restore_files(
            lines.withColumn("delivery", delivery_id), staging_dir, ["delivery"]
        )
        return landing_dir

    def run(self, start_queries: Callable[[], Sequence[StreamingQuery]]) -> None:
        """Move each delivery to its landing directory, then start the queries and await them."""
        # Spark never coalesces state store partitions, so size their number to the input.
        partition_conf = {PARTITIONS: task_count(self._spark, self._rows)}
        for delivery_id in range(self._deliveries):
            for staging, landing in self._folders:
                if f"delivery={delivery_id}" in staging.names():
                    landing.move_in(
                        f"{staging.path}/delivery={delivery_id}", f"{delivery_id:04d}"
                    )
            with configured(self._spark, partition_conf):
                queries = start_queries()
            await_all(queries)

    def _add_folders(self) -> tuple[str, str]:
        root = new_folder(self._spark, "replay")
        staging = Folder(self._spark, f"{root}/waiting")
        landing = Folder(self._spark, f"{root}/landing")
        landing.create()
        self._folders.append((staging, landing))
        return staging.path, landing.path
