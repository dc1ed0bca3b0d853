"""Skew-resistant joins, row numbering and row replication."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DatetimeType, IntegralType, StringType, StructType

from tastegrid.functions.batches import Batches
from tastegrid.settings import (
    PARTITIONS,
    broadcast_bytes,
    configured,
    group_rows,
    task_count,
)
from tastegrid.sources.storage import cut_lineage, create_local_table

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64
# Salt buckets are hash partitioned, so use several small ones per task to balance the load.
_RANGES_PER_TASK = 4
# Maximum number of rows that one task should sort or hold in a hash table.
_TASK_ROWS = 500_000


def fits_broadcast(table: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Check whether a table fits the broadcast limit, stopping the scan once it is exceeded."""
    return (
        not table.select()
        .offset(broadcast_bytes(table.sparkSession) // row_bytes)
        .take(1)
    )


def deterministic_columns(rows: DataFrame) -> list[Column]:
    """Return the integer, string and datetime columns, which unlike floats recompute exactly."""
    exact_types = IntegralType, StringType, DatetimeType
    names = (
        field.name for field in rows.schema if isinstance(field.dataType, exact_types)
    )
    return [col("`" + name.replace("`", "``") + "`") for name in names]


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, and helpers for salting them.

    Attributes:
        schema: The schema of the key columns.
        table: Each hot key's hash and number of salt buckets; None if there are no hot keys.
        n_rows: The estimated row count; 0 if the input is too small to have hot keys.
    """

    schema: StructType
    table: DataFrame | None
    n_rows: int = 0

    @classmethod
    def find(cls, rows: DataFrame, *keys: str, above: int | None = None) -> "HotKeys":
        """Detect keys with more than ``above`` rows by sampling, which only affects load balance.

        The hot key table is capped at a few rows per task. Regardless of input size, that covers
        every key with more rows than one salt bucket's portion of a task.
        """
        spark = rows.sparkSession
        keys_df = rows.select(*keys)
        above, max_buckets = above or group_rows(spark), _RANGES_PER_TASK * task_count(
            spark
        )
        fraction = min(1.0, 100 / above)
        counts = keys_df.sample(fraction, seed=1).rollup(xxhash64(*keys)).count()
        hot_counts = counts.filter(col("count") > fraction * above).orderBy(
            desc("count")
        )
        sample_counts = dict(hot_counts.take(max_buckets + 1))
        n_rows = round(sample_counts.pop(None, 0) / fraction)
        bucket_counts = [
            (
                key,
                min(
                    max_buckets,
                    math.ceil(_RANGES_PER_TASK * count / (fraction * above)),
                ),
            )
            for key, count in sample_counts.items()
        ]
        table = (
            create_local_table(spark, bucket_counts, "hash long, pieces int")
            if bucket_counts
            else None
        )
        return cls(keys_df.schema, table, n_rows)

    def __bool__(self) -> bool:
        return self.table is not None

    @property
    def keys(self) -> list[str]:
        """The names of the key columns."""
        return self.schema.fieldNames()

    @property
    def salt(self) -> str:
        """The name of the salt column."""
        return "_".join([*self.keys, "salt"])

    @property
    def columns(self) -> list[str]:
        """The columns to join or group on: the keys, plus the salt if any key is hot."""
        return [*self.keys, self.salt] if self else self.keys

    def with_pieces(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the column ``name`` with each key's number of salt buckets (1 unless it is hot)."""
        if not self:
            return rows.withColumn(name, lit(1))
        key_hash = xxhash64(
            *(col(key.name).try_cast(key.dataType) for key in self.schema)
        )
        table = broadcast(self.table.toDF(f"{name}_hash", name))
        joined = rows.join(table, key_hash == col(f"{name}_hash"), "left")
        return joined.drop(f"{name}_hash").withColumn(name, coalesce(name, lit(1)))

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of hot keys; all other rows get salt 0.

        The salt hashes both the row, to split a key concentrated in one partition, and the input
        partition id, to separate duplicate rows. Unlike a random salt, it is deterministic across
        task retries.
        """
        if not self:
            return rows
        salt = pmod(
            xxhash64(spark_partition_id(), *deterministic_columns(rows)), col(self.salt)
        )
        return self.with_pieces(rows, self.salt).withColumn(self.salt, salt.cast("int"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt, to join with the output of :meth:`split`."""
        if not self:
            return table
        salts = explode(sequence(lit(0), col(self.salt) - 1))
        return self.with_pieces(table, self.salt).withColumn(self.salt, salts)


def bounded_partition_count(rows: DataFrame) -> int:
    """Return a partition count that keeps the cluster busy and bounds the rows per partition."""
    n_rows = rows.count()
    return max(task_count(rows.sparkSession, n_rows), math.ceil(n_rows / _TASK_ROWS))


@contextmanager
def matching_shuffles(spark: SparkSession, n_rows: int) -> Iterator[int]:
    """Temporarily set the shuffle partition count to bound partition size for ``n_rows`` rows.

    All shuffles in the ``with`` block share the yielded count, so tables partitioned by the same
    key are co-partitioned and can be joined without another shuffle.
    """
    tasks = max(task_count(spark, n_rows), math.ceil(n_rows / _TASK_ROWS))
    with configured(spark, {PARTITIONS: tasks}):
        yield tasks


def repartition_by_keys(
    rows: DataFrame, *keys: str, prefer: str | None = None
) -> DataFrame:
    """Repartition by key into bounded partitions ahead of a high-cardinality aggregation.

    Spark would otherwise partially aggregate each input split, which uses memory proportional to
    the split and barely reduces the data. Aggregations that include the keys need no further
    shuffle unless a hot key was salted. ``rows`` is counted and sampled, so it should be cheap to
    read.

    If ``prefer`` is given and has no hot values, rows are partitioned by that column alone.
    """
    if rows.isStreaming:
        return rows
    tasks = bounded_partition_count(rows)
    hot_keys = HotKeys.find(rows, *([prefer] if prefer else keys))
    if prefer and hot_keys:
        hot_keys = HotKeys.find(rows, *keys)
    return (
        hot_keys.split(rows).repartition(tasks, *hot_keys.columns).drop(hot_keys.salt)
    )


def clustered_stream(rows: DataFrame, key: str) -> DataFrame:
    """Repartition each micro-batch by key, keeping the existing distribution of hot keys.

    A stream cannot be sampled, so each task counts the keys in its own partition. It buffers the
    whole partition so that a retried task assigns rows identically regardless of arrival order.
    Rows should therefore be narrow and micro-batches bounded in size.
    """
    tasks = task_count(rows.sparkSession)
    num_buckets = _RANGES_PER_TASK * tasks

    def flag_hot_keys(batches: Batches) -> Batches:
        if not (buffered := list(batches)):
            return
        keys = pa.chunked_array([batch[key] for batch in buffered])
        values, counts = keys.value_counts().flatten()
        hot_values = values.filter(pc.greater(counts, max(1, len(keys) // num_buckets)))
        for batch in buffered:
            yield batch.append_column("is_hot", pc.is_in(batch[key], hot_values))

    flagged = rows.mapInArrow(flag_hot_keys, f"{rows.schema.toDDL()}, is_hot boolean")
    partition_key = when(col("is_hot"), spark_partition_id()).otherwise(F.hash(key))
    assigned = flagged.withColumn("task", pmod(partition_key, lit(tasks))).drop(
        "is_hot"
    )
    return assigned.repartitionById(tasks, "task").drop("task")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    above: int | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the keys that are hot in ``rows``.

    Large inputs are explicitly repartitioned to bound the size of each sort. Otherwise Spark would
    never exceed the session's shuffle partition count and would coalesce partitions that compress
    well.
    """
    spark = rows.sparkSession
    hot_keys = HotKeys.find(rows, *([on] if isinstance(on, str) else on), above=above)
    rows, table = hot_keys.split(rows), hot_keys.replicate(table)
    if hot_keys.n_rows > _TASK_ROWS * spark.sparkContext.defaultParallelism:
        tasks = max(task_count(spark), math.ceil(hot_keys.n_rows / _TASK_ROWS))
        rows, table = (
            side.repartition(tasks, *hot_keys.columns) for side in (rows, table)
        )
    return rows.join(table, hot_keys.columns, how).drop(hot_keys.salt)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    above: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner join two materialized tables that may both have hot keys.

    Each side salts its own hot keys and is replicated across the other side's salts, so every pair
    of salt buckets is joined. Set ``tasks`` to stop Spark from coalescing partitions that are
    small before the join but large after it.
    """
    sides, on = [left, right], list(keys)
    for i, hot_keys in enumerate(
        [HotKeys.find(side, *keys, above=above) for side in sides]
    ):
        if hot_keys:
            sides[i], sides[1 - i] = hot_keys.split(sides[i]), hot_keys.replicate(
                sides[1 - i]
            )
            on.append(f"{hot_keys.salt}_{i}")
            sides = [side.withColumnRenamed(hot_keys.salt, on[-1]) for side in sides]
    if tasks:
        sides = [side.repartition(tasks, *on) for side in sides]
    return sides[0].join(sides[1], on).drop(*on[len(keys) :])


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key.

    Uses a broadcast join if the table is small enough, and a salted shuffle join otherwise. The
    table is read more than once, so it should be materialized or checkpointed. A stream cannot be
    sampled for hot keys, so it must be joined to a large table inside ``foreachBatch``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, row_bytes):
        return rows.join(broadcast(table), keys, how)
    if rows.isStreaming:
        raise ValueError(
            "the table is too large to broadcast; join it inside foreachBatch"
        )
    return salted_join(rows, table, keys, how)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    A window function would sort an entire group in one task. Instead, rows are range partitioned
    so that large groups span partitions, and only the per-partition counts need a running sum.
    """
    # The input partition id breaks ties between duplicate rows. Duplicates compress so well that
    # Spark would coalesce their ranges again without an explicit partition count.
    sorted_df = cut_lineage(
        rows.withColumn("source", spark_partition_id())
        .repartitionByRange(task_count(rows.sparkSession), *keys, *order_by, "source")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *rows.columns,
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    range_stats = sorted_df.groupBy("range", *keys).agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    running_window = Window.partitionBy(*keys).orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = cut_lineage(
        range_stats.select(
            "range",
            *keys,
            (F.sum("size").over(running_window) - col("size") - col("first")).alias(
                "shift"
            ),
            F.sum("size").over(full_window).alias("group_size"),
        )
    )
    offsets = broadcast(offsets) if fits_broadcast(offsets) else offsets
    position = (col("serial") + col("shift")).alias("position")
    return sorted_df.join(offsets, ["range", *keys]).select(
        *rows.columns, position, "group_size"
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks and repartitioned across the cluster before being exploded.
    """
    max_chunk_size = min(group_rows(rows.sparkSession), 10_000)
    value_cols = [name for name in rows.columns if name != count_col]
    chunks = rows.filter(col(count_col) > 0).withColumn(
        "made", explode(sequence(lit(0), col(count_col) - 1, lit(max_chunk_size)))
    )
    chunk_size = least(col(count_col) - col("made"), lit(max_chunk_size)).cast("int")
    repartitioned = chunks.repartition(
        task_count(rows.sparkSession), *value_cols, "made"
    )
    return repartitioned.withColumn(
        "copy", explode(array_repeat(lit(0), chunk_size))
    ).select(*value_cols)
