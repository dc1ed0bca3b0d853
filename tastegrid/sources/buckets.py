"""Table versions that are hash-bucketed on key columns so that lookups can prune files."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tastegrid.operators.skew import deterministic_columns
from tastegrid.settings import group_rows, task_count
from tastegrid.sources.storage import Folder
from tastegrid.sources.versions import DEFAULT_TABLE, Version, VersionStore

# Past this limit, buckets grow in size instead. It also bounds the bucket ids a lookup collects.
_MAX_BUCKETS = 1 << 18


def _bucket_id(key_columns: Sequence[str], num_buckets: int) -> Column:
    return pmod(F.hash(*key_columns), lit(num_buckets)).alias("bucket")


def write_bucketed(
    store: VersionStore,
    df: DataFrame,
    key_columns: Sequence[str],
    metadata: Mapping[str, Any],
    unique: bool = False,
) -> Version:
    """Write a version partitioned by bucket, with a power-of-two bucket count based on row count.

    If the keys are ``unique``, the buckets are balanced without needing a sampling pass.
    """
    rows_per_bucket = max(64, group_rows(store.spark) // 16)
    num_buckets = min(_MAX_BUCKETS, 1 << (df.count() // rows_per_bucket).bit_length())
    num_tasks = min(num_buckets, task_count(store.spark))
    bucketed = df.select("*", _bucket_id(key_columns, num_buckets))
    if unique:
        repartitioned = bucketed.repartitionById(num_tasks, col("bucket") % num_tasks)
    else:
        # Range partitioning can split a bucket skewed by a hot key across several tasks.
        repartitioned = bucketed.repartitionByRange(
            num_tasks, "bucket", xxhash64(*deterministic_columns(df))
        )
    return store.add(
        {DEFAULT_TABLE: repartitioned}, {**metadata, "buckets": num_buckets}, ["bucket"]
    )


def read_bucketed(
    versions: Sequence[Version], lookup_keys: DataFrame | None = None
) -> list[DataFrame]:
    """Read each version, pruning to the buckets that may hold ``lookup_keys`` when worthwhile."""
    max_num_buckets, matched_ids = (
        max((version.notes["buckets"] for version in versions), default=1),
        None,
    )
    if lookup_keys is not None and max_num_buckets > 1:
        buckets = lookup_keys.select(
            _bucket_id(lookup_keys.columns, max_num_buckets)
        ).distinct()
        matched_ids = [row.bucket for row in buckets.collect()]

    def read_version(version: Version) -> DataFrame:
        bucket_ids = {
            bucket_id % version.notes["buckets"] for bucket_id in matched_ids or ()
        }
        if matched_ids is None or 2 * len(bucket_ids) > version.notes["buckets"]:
            return version.read()
        folder = Folder(version.spark, f"{version.folder}/{DEFAULT_TABLE}")
        partition_dirs = filter(
            folder.has, (f"bucket={bucket_id}" for bucket_id in bucket_ids)
        )
        reader = version.spark.read.schema(
            StructType.fromJson(version.schemas[DEFAULT_TABLE])
        )
        return reader.parquet(*(f"{folder.path}/{name}" for name in partition_dirs))

    return [read_version(version).drop("bucket") for version in versions]
