"""Idempotent Parquet sinks that apply each write exactly once, even when it is retried."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.ordering import first_per_group
from blotter.operators.skew import build_pushdown_filter
from blotter.sources.tables import is_catalog_name
from blotter.storage import SharedPath, empty_dataframe

_NUM_BUCKETS = 2**20
_FILES_PER_MOVER, _MOST_MOVERS = 32, 32

# Pre-commit hook that receives a write's rows, read back from its staged files.
PreviewCallback = Callable[[DataFrame], None]


class SchemaMismatchError(ValueError):
    """Raised when a table, or a DataFrame written to it, does not match the declared schema."""


def _validate_schema(table: str, expected: StructType, actual: StructType) -> None:
    if {field.simpleString() for field in actual} != {
        field.simpleString() for field in expected
    }:
        raise SchemaMismatchError(
            f"{table}: expected {expected.simpleString()}, got {actual.simpleString()}"
        )


class _ParquetTable:
    """A directory of Parquet files with a declared schema, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = SharedPath(spark, path)
        schema_file = self.folder / "_schema.json"
        if schema_file.exists():
            _validate_schema(
                path, schema, StructType.fromJson(json.loads(schema_file.read_text()))
            )
            return
        if self.folder.is_file() or self.folder.names():
            _validate_schema(path, schema, spark.read.parquet(path).schema)
        schema_file.write_text(schema.json())

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select the columns in schema order; a null in a non-nullable column fails the write."""
        _validate_schema(self.folder.path, self.schema, df.schema)
        return df.select(
            [
                (
                    F.col(field.name)
                    if field.nullable
                    else F.coalesce(
                        field.name, F.raise_error(f"{field.name} is null")
                    ).alias(field.name)
                )
                for field in self.schema
            ]
        )


class AppendTable(_ParquetTable):
    """An append-only plain Parquet table, identified by path or catalog name.

    The table is created if it does not exist; :class:`SchemaMismatchError` is raised if it exists
    with a different schema. ``max_rows_per_file`` caps the rows per output file. If the table is
    ``ordered``, a stream reads the files of each write in partition order.
    ``compression`` overrides the format's default codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        max_rows_per_file: int | None = None,
        ordered: bool = False,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self._ordered, self._format = ordered, file_format
        self._name = table if is_catalog_name(table) else None
        self._partition_by = list(partition_by)
        self._options = {"maxRecordsPerFile": max_rows_per_file or 0}
        if compression:
            self._options["compression"] = compression
        if self._name:
            if not spark.catalog.tableExists(table):
                empty_df = spark.createDataFrame([], schema).limit(0)
                empty_df.write.saveAsTable(
                    table, "parquet", partitionBy=self._partition_by
                )
            _validate_schema(table, schema, spark.table(table).schema)
        super().__init__(
            spark, _get_parquet_location(spark, table) if self._name else table, schema
        )

    def append(
        self,
        df: DataFrame,
        write_id: str | None = None,
        preview: PreviewCallback | None = None,
    ) -> bool:
        """Append rows unless ``write_id`` is already committed. Return whether ``df`` was evaluated."""
        is_new = write_id is None or not (self.folder / f"_writes/{write_id}").exists()
        self.add_files(df, write_id, preview)
        return is_new

    def add_files(
        self,
        df: DataFrame,
        write_id: str | None = None,
        preview: PreviewCallback | None = None,
    ) -> list[SharedPath]:
        """Like :meth:`append`, but return the files that this call added to the table.

        Files are first committed to a per-write directory hidden from readers, then moved into the
        table, so a retry only has to finish the moves. If ``preview`` fails, nothing is committed.
        """
        commit_dir = self.folder / f"_writes/{write_id or uuid.uuid4().hex}"
        if not commit_dir.exists():
            with commit_dir.staged() as staging_dir:
                writer = self._conformed(df).write.partitionBy(self._partition_by)
                writer.save(staging_dir.path, self._format, **self._options)
                if preview:
                    staged_moves = _iter_file_moves(
                        staging_dir, self.folder, len(self._partition_by)
                    )
                    preview(self._read(staging_dir, [src for src, _ in staged_moves]))
        moves = list(_iter_file_moves(commit_dir, self.folder, len(self._partition_by)))
        if self._ordered:
            _move_files_in_order(moves)
        else:
            _move_files_concurrently(moves)
        if self._name:
            if self._partition_by:
                self.spark.catalog.recoverPartitions(self._name)
            self.spark.catalog.refreshTable(self._name)
        return [dst for _, dst in moves]

    def write_batch(
        self,
        df: DataFrame,
        writer_id: str,
        batch_id: int,
        preview: PreviewCallback | None = None,
    ) -> bool:
        """Append one micro-batch of a streaming job."""
        return self.append(df, f"{writer_id}-{batch_id}", preview)

    def read(self, files: Sequence[SharedPath] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``files``."""
        return self._read(self.folder, files)

    def _read(
        self, folder: SharedPath, files: Sequence[SharedPath] | None
    ) -> DataFrame:
        if files is not None and not files:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", folder.path)
        df = reader.load([source.path for source in files or [folder]], self._format)
        return df.select(self.schema.names)


def _get_parquet_location(spark: SparkSession, name: str) -> str:
    describe_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(describe_df.first()[0])
    if metadata.get("provider", "").lower() != "parquet":
        raise ValueError(f"{name} is not a Parquet table")
    return metadata["location"]


def _iter_file_moves(
    source: SharedPath, destination: SharedPath, depth: int
) -> Iterator[tuple]:
    """Yield ``(src, dst)`` for each file under ``depth`` directory levels, in numeric order."""
    for name in sorted(source.names(), key=len):
        if depth:
            yield from _iter_file_moves(source / name, destination / name, depth - 1)
        else:
            yield source / name, destination / name


def _move_files_in_order(moves: Sequence[tuple[SharedPath, SharedPath]]) -> None:
    """Move files with increasing modification times, which Spark's file source sorts by."""
    mtime_ms = 0
    for src, dst in moves:
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
        src.set_modified(mtime_ms)
        src.move_to(dst)


def _move_files_concurrently(moves: Sequence[tuple[SharedPath, SharedPath]]) -> None:
    """Rename files in parallel, since each rename is a round trip on a remote file system."""
    with ThreadPoolExecutor(
        min(_MOST_MOVERS, 1 + len(moves) // _FILES_PER_MOVER)
    ) as pool:
        for future in [pool.submit(src.move_to, dst) for src, dst in moves]:
            future.result()


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one current row per key and a single writer of increasing versions.

    An upsert writes only the changed rows, and :meth:`read` applies them to the latest snapshot.
    Every few upserts the changes are compacted into one part or, once they reach the snapshot's
    size, into a new snapshot. This bounds the number of directories a reader opens, and makes
    maintenance cost scale with change volume rather than table size. Compacted parts are clustered
    by a hash bucket of the key, which lets a lookup skip the buckets it does not need.
    """

    MAX_CHANGE_PARTS = 8

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._written_here: set[str] = set()

    @property
    def version(self) -> int:
        """The latest version applied, or -1 if there is none."""
        return max(map(_parse_version, self.folder.names()), default=-1)

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert rows, which must be unique by key. Return whether the version was new."""
        if version <= self.version:
            return False
        self._write(df, version, "changes" if version else "snapshot")
        self._merge_if_due(version)
        return True

    def write_batch(self, df: DataFrame, writer_id: str, batch_id: int) -> bool:
        """Upsert one micro-batch of a streaming job. Version 0 is reserved for an initial load.

        A second job is rejected, because its batches would be mistaken for retries of the first's.
        """
        writer_file = self.folder / "_writer"
        if not writer_file.exists():
            writer_file.write_text(writer_id)
        elif writer_file.read_text() != writer_id:
            raise ValueError(f"{self.folder} is kept by a job with another checkpoint")
        return self.upsert(df, batch_id + 1)

    def read(
        self, matching: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return the current rows, optionally only those whose key occurs in ``matching``.

        A writer retrying the latest version can pass it as ``before`` to read the prior state.
        """
        parts = self._live_parts(before)
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        bucket_filter = F.lit(True)
        if matching is not None:
            # Parts written by earlier releases have no bucket column.
            bucket_filter = build_pushdown_filter(
                matching.select(self._bucket), "_bucket"
            ) | F.isnull("_bucket")
        df = self._keyed(parts[:1], matching).filter(bucket_filter)
        if len(parts) > 1:
            changes_df = self._keyed(parts[1:], matching).filter(bucket_filter)
            unchanged_df = df.join(changes_df.select("_key"), "_key", "anti")
            df = unchanged_df.unionByName(
                self._latest(changes_df) if len(parts) > 2 else changes_df
            )
        return df.select(self.schema.names)

    @property
    def _bucket(self) -> Column:
        key_columns = (F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*key_columns), F.lit(_NUM_BUCKETS)).alias("_bucket")

    def _keyed(
        self, parts: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        join_key = F.struct(*self.keys).alias("_key")
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("_bucket", "long")
        )
        df = reader.parquet(*(f"{self.folder}/{part}" for part in parts))
        df = df.select("*", join_key, F.col("_metadata.file_path").alias("_part"))
        return (
            df
            if matching is None
            else df.join(matching.select(join_key), "_key", "semi")
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self.keys, [F.desc("_part")])

    def _live_parts(self, before: float = math.inf) -> list[str]:
        """Return the base part (latest snapshot, else the first part) and the changes to apply."""
        names = [name for name in self.folder.names() if _parse_version(name) < before]
        names = _parts_from_latest("-snapshot", names)
        return names[:1] + _parts_from_latest("-merged", names[1:])

    def _merge_if_due(self, version: int) -> None:
        base_part, *change_parts = self._live_parts()
        if len(change_parts) < self.MAX_CHANGE_PARTS:
            return
        if (
            sum((self.folder / name).size() for name in change_parts)
            < (self.folder / base_part).size()
        ):
            merged_df = self._latest(self._keyed(change_parts)).select(
                self.schema.names
            )
            self._write(merged_df, version, "merged")
        else:
            self._write(self.read(), version, "snapshot")
        # Retain the parts just compacted until the next compaction, for in-flight readers.
        for name in self._written_here - {
            base_part,
            *change_parts,
            *self._live_parts(),
        }:
            (self.folder / name).remove()
            self._written_here.remove(name)

    def _write(self, df: DataFrame, version: int, part_type: str) -> None:
        df = self._conformed(df).select("*", self._bucket)
        name = f"{version:012d}-{part_type}"
        if part_type != "changes":
            df = df.repartitionByRange("_bucket").sortWithinPartitions("_bucket")
        with (self.folder / name).staged() as staging_dir:
            df.write.parquet(staging_dir.path)
        self._written_here.add(name)


def _parse_version(part: str) -> int:
    return int(part.partition("-")[0])


def _parts_from_latest(suffix: str, parts: list[str]) -> list[str]:
    return parts[
        max((i for i, name in enumerate(parts) if name.endswith(suffix)), default=0) :
    ]
