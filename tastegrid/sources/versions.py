"""Versioned Parquet outputs with atomic commits.

Spark's ``overwrite`` mode deletes existing files first, so a job that fails midway leaves nothing
to read. Instead, each write goes to a new directory and is committed by writing a small manifest::

    <path>/manifests/00000002.json
    <path>/data/00000002-<token>/<table>/part-*.parquet

Nothing is ever deleted. Each path supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.sources.storage import Folder

DEFAULT_TABLE = "rows"


def _manifest_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of related tables, with its metadata in ``notes``."""

    spark: SparkSession
    number: int
    folder: str
    schemas: Mapping[str, Any]
    notes: Mapping[str, Any]

    def read(self, table_name: str = DEFAULT_TABLE) -> DataFrame:
        """Read a table from this version."""
        schema = StructType.fromJson(self.schemas[table_name])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table_name}")


class VersionStore:
    """Reads and commits the versions under a path, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._manifests = Folder(spark, f"{path}/manifests")
        self._seen = 0

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        # Streams call this every micro-batch, so list the directory only until a version is found.
        if not self._seen:
            names = (name for name in self._manifests.names() if name.endswith(".json"))
            self._seen = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self._manifests.has(_manifest_name(self._seen + 1)):
            self._seen += 1
        return self._seen

    def get(self, version_number: int | None = None) -> Version:
        """Return a committed version, defaulting to the latest."""
        version_number = (
            self.last_number() if version_number is None else version_number
        )
        if version_number == 0:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return self._version(
            version_number,
            json.loads(self._manifests.read_text(_manifest_name(version_number))),
        )

    def add(
        self,
        tables: Mapping[str, DataFrame],
        metadata: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write ``tables`` and commit them atomically as the next version."""
        version_number = self.last_number() + 1
        data_dir = f"data/{version_number:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.parquet(
                f"{self.path}/{data_dir}/{name}", partitionBy=list(partition_by)
            )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        manifest = {
            "folder": data_dir,
            "schemas": schemas,
            "notes": dict(metadata or {}),
        }
        self._manifests.write_text(_manifest_name(version_number), json.dumps(manifest))
        return self._version(version_number, manifest)

    def _version(self, version_number: int, manifest: Mapping[str, Any]) -> Version:
        data_dir = f"{self.path}/{manifest['folder']}"
        return Version(
            self.spark, version_number, data_dir, manifest["schemas"], manifest["notes"]
        )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit ``df`` as the latest version at ``path`` and read it back."""
    return (
        VersionStore(df.sparkSession, path)
        .add({DEFAULT_TABLE: df}, partition_by=partition_by)
        .read()
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table published at ``path``."""
    return VersionStore(spark, path).get().read()


def read_or_initialize(initial_df: DataFrame, path: str) -> DataFrame:
    """Read the latest table at ``path``, publishing ``initial_df`` first if there is none."""
    spark = initial_df.sparkSession
    if VersionStore(spark, path).last_number():
        return read_published(spark, path)
    return publish(initial_df, path)
