"""SparkSession factory with recommended defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column operation slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each streaming query starts its own Python workers and recompiles its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single micro-batch can generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
