"""Helpers for building small test feeds. All messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.streaming.job import JobConfig

BASE_TIME = datetime(2024, 1, 1)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def create_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: list[dict], schema: StructType) -> str:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def make_message(
    message_id: int, event_offset: float, publish_offset: float, **fields
) -> dict:
    """Build a message with event and publish times given in seconds after ``BASE_TIME``."""
    payload = {
        "pdid": message_id,
        "pddistrict": "NORTH",
        "location": "(41.3, -141.5)",
        **fields,
    }
    event_time = f"{at(event_offset).isoformat()}Z"
    return {
        "message_id": message_id,
        "publish_time": at(publish_offset),
        "attributes": dict.fromkeys(schemas.TIME_ATTRIBUTES, event_time),
        "payload": json.dumps(payload),
    }


class FileStreamSource:
    """A streaming source directory to which a test publishes one file at a time."""

    def __init__(self, folder: Path):
        self._folder, self._numbers = folder, count()
        (folder / "feed").mkdir()

    def config(self, **options) -> JobConfig:
        paths = {name: str(self._folder / name) for name in ("target", "checkpoint")}
        return JobConfig(
            str(self._folder / "feed"), **{"state_partitions": 2, **paths, **options}
        )

    def publish(self, *messages: dict) -> None:
        filename = f"{next(self._numbers)}.parquet"
        write_table(self._folder / filename, list(messages), schemas.MESSAGES)
        (self._folder / filename).rename(self._folder / "feed" / filename)
