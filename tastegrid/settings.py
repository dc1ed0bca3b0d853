"""Size thresholds that control how work is distributed, read from the Spark session config."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.tastegrid.batchBytes"
BROADCAST_BYTES = "spark.tastegrid.broadcastBytes"
GROUP_ROWS = "spark.tastegrid.groupRows"
PARTITIONS = "spark.sql.shuffle.partitions"

_config_lock = threading.RLock()


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per file stream micro-batch; by default 128 MB per task."""
    return int(spark.conf.get(BATCH_BYTES, str(task_count(spark) * (128 << 20))))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def group_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a key, block or tile is split."""
    return int(spark.conf.get(GROUP_ROWS, "250000"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_count(spark: SparkSession, row_count: int | None = None) -> int:
    """Return the number of tasks needed to fully utilize the cluster.

    Given ``row_count``, tasks only outnumber cores if each gets at least :func:`group_rows` rows.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(PARTITIONS, None) is None:
        return cores
    partitions = int(spark.conf.get(PARTITIONS))
    return max(
        cores,
        (
            partitions
            if row_count is None
            else min(partitions, row_count // group_rows(spark))
        ),
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block, holding a lock until they are restored."""
    with _config_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
