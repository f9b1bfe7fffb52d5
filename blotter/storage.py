"""Path utilities and scratch storage for the cluster's shared file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCRATCH_NAME = f"blotter-{uuid.uuid4().hex}"
_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


class SharedPath:
    """A file or directory on any Hadoop file system.

    Commits rely on atomic renames, as Spark's own streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._fs.makeQualified(self._hadoop).getParent().toString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for non-Spark readers."""
        return self._fs.makeQualified(self._hadoop).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._hadoop).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._hadoop)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop)

    def make_temporary_folder(self) -> None:
        """If this directory is missing, create it and mark it for deletion when Spark exits."""
        if not self.exists():
            self.make_folder()
            self._fs.deleteOnExit(self._hadoop)

    def set_modified(self, mtime_millis: int) -> None:
        self._fs.setTimes(self._hadoop, mtime_millis, -1)

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path. An existing destination is never overwritten."""
        if destination.exists():
            raise FileExistsError(destination.path)
        self._fs.mkdirs(destination._hadoop.getParent())
        if not self._fs.rename(self._hadoop, destination._hadoop):
            raise OSError(f"could not move {self} to {destination}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in this run."""
        self._fs.delete(self._hadoop, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        with self.staged() as staging_path:
            stream = self._fs.create(staging_path._hadoop, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def staged(self) -> Iterator[SharedPath]:
        """Yield a hidden sibling staging path, and rename it to this path if the block succeeds."""
        staging_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        yield staging_path
        staging_path.move_to(self)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on Spark exit.

    The directory is created under the shared ``spark.checkpoint.dir`` or the context's checkpoint
    directory. If neither is set, it falls back to ``hadoop.tmp.dir`` on the default file system.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        root = SharedPath(
            spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        ).qualified
        if root.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
    scratch_dir = SharedPath(spark, root) / _SCRATCH_NAME
    scratch_dir.make_temporary_folder()
    return f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write rows to shared scratch storage so that a plan can reuse them without recomputation.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    accurate size statistics, so a join broadcasts the result only if it really is small.
    """
    path = scratch_path(rows.sparkSession, "step")
    _materialized_paths.get([]).append(path)
    stored_df = store(rows, path)
    return reader.read.schema(rows.schema).parquet(path) if reader else stored_df


def materialize_with_aggregates(
    rows: DataFrame, *aggregates: str, reader: SparkSession | None = None
) -> tuple[DataFrame, tuple]:
    """Like :func:`materialize`, but also compute SQL aggregates over all rows in the same pass."""
    observation = Observation()
    agg_columns = (
        F.expr(expr).alias(str(index)) for index, expr in enumerate(aggregates)
    )
    stored_df = materialize(rows.observe(observation, *agg_columns), reader)
    metrics = observation.get
    return stored_df, tuple(metrics[str(index)] for index in range(len(aggregates)))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to shared storage, preserving partitioning, and clean up upstream shuffles.

    A job with several large shuffles then needs local disk for only one of them at a time.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    checkpointed_df = rows.checkpoint()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote inside the block."""
    written_paths: list[str] = []
    token = _materialized_paths.set(written_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in written_paths:
            SharedPath(spark, path).remove()
