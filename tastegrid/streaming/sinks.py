"""Exactly-once streaming sinks that append to a Parquet table or upsert into a keyed one."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tastegrid.operators.skew import lookup, top_k_per_group
from tastegrid.settings import configured
from tastegrid.sources.buckets import write_bucketed, read_bucketed
from tastegrid.sources.storage import ScratchStore, scratch_space, create_local_table
from tastegrid.sources.versions import DEFAULT_TABLE, VersionStore

Trigger = Mapping[str, Any] | None

# State can far exceed the heap, so default to RocksDB unless the session configures a provider.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_DEFAULTS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# Changelog checkpointing makes frequent commits cheap, but every restart replays the log row by
# row. Streams that stop after each run (availableNow) therefore use snapshot checkpoints instead.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# Tracking the state row count for progress reports costs an extra lookup for every new row.
_TRACK_ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


class MergedTable:
    """A merge-on-read Parquet table with one row per key, where batches upsert only changed rows.

    Each batch adds a version, and reads return the latest row per key. Compaction is tiered: every
    ``fan_in``-th version compacts those since the previous such version, as does every
    ``fan_in ** 2``-th, and so on. Read and write amplification both grow only logarithmically.

    Args:
        spark: The Spark session.
        path: The table directory.
        keys: The primary key columns. If empty, the table is append-only.
        schema: The table schema, as a DDL string.
        found_by: The columns to bucket by, so that :meth:`read` can prune most files.
        fan_in: The number of versions compacted at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        found_by: Sequence[str] = (),
        fan_in: int = 8,
    ):
        self._versions = VersionStore(spark, path)
        self._found_by = list(found_by)
        self._keys = list(keys)
        self._schema = schema
        self._fan_in = fan_in

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, e.g. when it is replayed after a crash."""
        version = self._versions.last_number()
        return version > 0 and self._versions.get(version).notes["batch_id"] >= batch_id

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must contain at most one row per key."""
        if self.has_batch(batch_id):
            drain_batch(changes_df)
            return
        version = self._versions.last_number() + 1
        dfs_to_compact = self._pieces(version - 1, version - self._span(version))
        df = self._newest([self._typed(changes_df), *dfs_to_compact])
        metadata = {"batch_id": batch_id}
        if self._found_by:
            is_unique = set(self._keys) == set(self._found_by)
            write_bucketed(self._versions, df, self._found_by, metadata, is_unique)
        else:
            self._versions.add({DEFAULT_TABLE: df}, metadata)

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or only those matching the distinct values in ``filter_df``."""
        bucket_keys_df = None
        if filter_df is not None and self._found_by:
            bucket_keys_df = self._typed(filter_df).select(*self._found_by)
        version_dfs = self._pieces(self._versions.last_number(), 0, bucket_keys_df)
        if not version_dfs:
            return create_local_table(self._versions.spark, [], self._schema)
        return self._newest(version_dfs, filter_df)

    def _typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in ``df``, cast to the schema since hashes depend on types."""
        fields = (
            field
            for field in StructType.fromDDL(self._schema)
            if field.name in df.columns
        )
        return df.select(*(col(field.name).cast(field.dataType) for field in fields))

    def _span(self, version: int) -> int:
        """Return the number of batches that a version covers."""
        span = 1
        while version % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _pieces(
        self, version: int, after_version: int, bucket_keys_df: DataFrame | None = None
    ) -> list[DataFrame]:
        live_versions = []
        while version > after_version:
            live_versions.append(self._versions.get(version))
            version -= self._span(version)
        return (
            read_bucketed(live_versions, bucket_keys_df)
            if self._found_by
            else [v.read() for v in live_versions]
        )

    def _newest(
        self, version_dfs: Sequence[DataFrame], filter_df: DataFrame | None = None
    ) -> DataFrame:
        dfs_with_age = (
            version_df.withColumn("age", lit(age))
            for age, version_df in enumerate(version_dfs)
        )
        df = reduce(DataFrame.unionByName, dfs_with_age)
        if filter_df is not None:
            df = lookup(df, filter_df, filter_df.columns, "left_semi")
        if self._keys and len(version_dfs) > 1:
            df = top_k_per_group(df, self._keys, ["age"], 1).drop("place")
        return df.drop("age")


def drain_batch(batch_df: DataFrame) -> None:
    """Write a batch to the noop sink, since stateful operators only commit executed batches."""
    batch_df.write.format("noop").mode("append").save()


def append_stream(
    stream_df: DataFrame, output_dir: str, name: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``<output_dir>/<name>``."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{name}"
    )
    return _start_query(
        stream_df.sparkSession, writer, f"{output_dir}/checkpoints/{name}", trigger
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``process_batch``, which must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(
        stream_df.sparkSession, writer, f"{output_dir}/checkpoints/batches", trigger
    )


def merge_stream_into(
    table: MergedTable,
    stream_df: DataFrame,
    compute_changes: Callable[[DataFrame, int, ScratchStore], DataFrame],
    output_dir: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert ``compute_changes(batch_df, batch_id, store)`` into a table exactly once per batch.

    The batch and any DataFrame passed to ``store`` stay in shared storage until the merge is done.
    Progress reports omit the state row count unless the session enables it.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space() as store:
            batch_df = store(batch_df)
            if not table.has_batch(batch_id):
                table.merge(compute_changes(batch_df, batch_id, store), batch_id)

    spark = stream_df.sparkSession
    with configured(
        spark, {_TRACK_ROW_COUNT_KEY: spark.conf.get(_TRACK_ROW_COUNT_KEY, "false")}
    ):
        return for_each_batch(stream_df, upsert_batch, output_dir, trigger)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    changelog_conf = {
        _CHANGELOG_CHECKPOINTING_KEY: "false" if trigger.get("availableNow") else "true"
    }
    # A query copies the session config when it starts, so the overrides can be reverted afterwards.
    defaults = (
        {}
        if spark.conf.get(_STATE_PROVIDER_KEY, None)
        else _STATE_DEFAULTS | changelog_conf
    )
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    with configured(spark, settings):
        return writer.start()
