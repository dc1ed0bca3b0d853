"""Shared storage utilities: temporary tables, checkpointing and small-file I/O."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.settings import configured, is_local


def shared_folder(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    A local session without that setting falls back to a temporary directory. The setting is
    required on a cluster, where a temporary directory would exist on only one node.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def cut_lineage(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def checkpoint_partitioned(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that joins and aggregations on its partition key need no shuffle."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with configured(table.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return cut_lineage(table)


class ScratchTable:
    """A DataFrame materialized as temporary Parquet files in shared storage, exposed as ``rows``.

    Unlike a checkpoint, it is compressed and supports column and partition pruning.
    """

    def __init__(self, table: DataFrame, partition_by: Sequence[str] = ()):
        self._spark = table.sparkSession
        self._folder = new_folder(self._spark, "table")
        table.write.parquet(self._folder, partitionBy=list(partition_by))
        self.rows = self._spark.read.schema(table.schema).parquet(self._folder)

    def remove(self) -> None:
        """Delete the table's directory. ``rows`` cannot be read afterwards."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


Store = Callable[[DataFrame], DataFrame]


class ScratchStore:
    """A ``Store`` whose tables are cleaned up when its :func:`scratch_space` context exits."""

    def __init__(self, exit_stack: ExitStack):
        self._cleanup = exit_stack

    def __call__(self, table: DataFrame) -> DataFrame:
        scratch_table = ScratchTable(table)
        self._cleanup.callback(scratch_table.remove)
        return scratch_table.rows

    def cache(self, table: DataFrame) -> DataFrame:
        """Persist a DataFrame on executor disks, avoiding Parquet encoding of long vectors.

        Lost partitions are recomputed, so the DataFrame must derive from materialized tables.
        """
        cached_df = table.persist(StorageLevel.DISK_ONLY)
        self._cleanup.callback(cached_df.unpersist)
        cached_df.count()
        return cached_df


@contextmanager
def scratch_space() -> Iterator[ScratchStore]:
    """Yield a callable that materializes DataFrames in shared storage until the context exits."""
    with ExitStack() as exit_stack:
        yield ScratchStore(exit_stack)


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame of report rows that can be read without launching tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class Folder:
    """A directory on any Hadoop-compatible file system, for small-file I/O and renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        root = self._to_path(self.path)
        if not self._system.exists(root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(root)
        )

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of the path."""
        summary = self._system.getContentSummary(self._to_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """If ``name`` is missing, run ``write_fn`` on a hidden path and rename that to ``name``."""
        if not self.has(name):
            temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            write_fn(temp_path)
            self.move_in(temp_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this directory as ``name``, which must not already exist."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        if not self._system.rename(self._to_path(source), self._child(name)):
            raise OSError(f"could not rename {source} to {self.path}/{name}")
