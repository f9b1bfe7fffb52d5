"""Daily totals maintained by incremental upserts instead of full recomputation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.times import utc_date, utc_week_start
from blotter.sources.sinks import KeyedTable
from blotter.storage import materialize


class DailyTotals:
    """Persistent table of message counts per key and ``event_date``.

    Besides ``count``, each row tracks ``first_count`` (the count when it was inserted),
    ``corrections`` (the number of later loads that updated it) and its ``last_load`` date.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        schema = StructType.fromDDL(f"""{key} string, event_date date,
            count long, first_count long, corrections long, last_load date""")
        self.table = KeyedTable(spark, path, schema, [key, "event_date"])

    def merge(self, deltas: DataFrame, load_date: date) -> None:
        """Add one load's ``count`` per key and date to the totals, upserting only affected rows.

        Loads must be applied in date order. A load dated on or before the previous one is a no-op.
        """
        keys = self.table.keys
        updates = deltas.selectExpr(
            *keys, "count", "NULL AS first_count", "NULL AS corrections"
        )
        merged = (
            self.table.read(matching=deltas)
            .drop("last_load")
            .unionByName(updates)
            .groupBy(keys)
            .agg(
                F.sum("count").alias("count"),
                F.expr("coalesce(max(first_count), sum(count)) AS first_count"),
                F.expr("coalesce(max(corrections) + 1, 0) AS corrections"),
            )
        )
        self.table.upsert(
            merged.withColumn("last_load", F.lit(load_date)), load_date.toordinal()
        )

    def merge_weeks(self, messages: DataFrame, ended: bool = False) -> None:
        """Merge decoded messages as one load per publish week, skipping weeks already loaded.

        The log's latest week may be incomplete, so it is deferred unless ``ended`` is true.
        """
        load_week = utc_week_start("publish_time")
        if self.table.version > 0:
            messages = messages.filter(
                load_week > F.lit(date.fromordinal(self.table.version))
            )
        dated_messages = messages.withColumn("event_date", utc_date("event_time"))
        deltas = materialize(
            dated_messages.groupBy(load_week.alias("load"), *self.table.keys).count()
        )
        weeks = sorted(deltas.select("load").distinct().collect())
        for (week,) in weeks if ended else weeks[:-1]:
            self.merge(deltas.filter(F.col("load") == F.lit(week)), week)
