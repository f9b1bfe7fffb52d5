"""Readers for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.functions.times import to_utc_ntz
from blotter.storage import SharedPath

# Below this many bytes per core, a Parquet table has too few row groups to keep all cores busy.
_MIN_BYTES_PER_CORE = 4 * 2**20
_STATE_PARTITION_BYTES = 2**20


def is_catalog_name(table: str) -> bool:
    """Return whether ``table`` is a catalog name rather than a path, which must contain a slash."""
    return "/" not in table


def read_table(
    spark: SparkSession, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a catalog table or Parquet path, converting TIMESTAMP columns to TIMESTAMP_NTZ in UTC.

    Passing ``schema`` avoids inferring it from the Parquet footers.
    """
    if is_catalog_name(table):
        df = spark.read.table(table)
    else:
        df = (spark.read if schema is None else spark.read.schema(schema)).parquet(
            table
        )
    tz_aware_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: to_utc_ntz(name) for name in tz_aware_columns})


def query_table(spark: SparkSession, table: str, sql: str) -> DataFrame:
    """Run a SQL query in which the ``{source}`` placeholder refers to ``table``."""
    return spark.sql(sql, source=read_table(spark, table))


def decode_tasks(spark: SparkSession, log_path: str) -> int | None:
    """Return the task count for decoding a log too small to parallelize on its own, else None."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if SharedPath(spark, log_path).size() < num_cores * _MIN_BYTES_PER_CORE
        else None
    )


def state_partitions(spark: SparkSession, log_path: str) -> int | None:
    """Return the state store partition count for a small log, or None for the session default."""
    return (
        decode_tasks(spark, log_path)
        and 1 + SharedPath(spark, log_path).size() // _STATE_PARTITION_BYTES
    )


def incidents_path(data_dir: str) -> str:
    return f"{data_dir}/incidents.parquet"


def messages_path(data_dir: str) -> str:
    return f"{data_dir}/incident_messages.parquet"


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored incidents. Rows that share a ``pdid`` are exact duplicates."""
    return read_table(spark, incidents_path(data_dir), schemas.INCIDENTS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, one row per delivery. Rows sharing a ``message_id`` are duplicates."""
    messages = read_table(spark, messages_path(data_dir), schemas.MESSAGES)
    num_tasks = decode_tasks(spark, messages_path(data_dir))
    return messages.repartition(num_tasks, "message_id") if num_tasks else messages


def read_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinate pairs used for distance calculations and plotting."""
    return read_table(spark, f"{data_dir}/point_pairs.parquet", schemas.POINT_PAIRS)


def read_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the backfill requests, each selecting stored incidents to export as messages."""
    return read_table(
        spark, f"{data_dir}/backfill_requests.parquet", schemas.BACKFILL_REQUESTS
    )
