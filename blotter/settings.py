"""Session settings for tuning the library to a cluster.

They affect query plans and batch sizes, but do not change exact (non-approximate) results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.blotter.rowsPerTask"
REPLAY_SLICE_BYTES = "spark.blotter.replaySliceBytes"

ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which groups are split across tasks and tables not broadcast."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_replay_slice_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch when replaying a stored message log."""
    return int(spark.conf.get(REPLAY_SLICE_BYTES, str(16 * 2**30)))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` overridden, isolating them from other queries."""
    if not settings:
        return spark
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(key) != value:
            session._jsparkSession.sessionState().conf().setConfString(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
