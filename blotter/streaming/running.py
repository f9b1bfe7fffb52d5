"""Steps that incrementally maintain a result over the whole stream or an entire window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import group_key
from blotter.functions.times import MICROS_PER_SECOND, utc_date, to_micros, to_millis
from blotter.operators.lateness import LatenessPolicy
from blotter.operators.records import get_latest_versions
from blotter.operators.skew import join_summary
from blotter.operators.spatial.closest_pair import closest_pair
from blotter.operators.spatial.proximity import find_nearby_pairs
from blotter.operators.windows import WINDOW
from blotter.sources.sinks import AppendTable, KeyedTable
from blotter.streaming.history import HistoryTable
from blotter.streaming.message_job import MicroBatch


def _filter_behind_watermark(batch: MicroBatch, messages: DataFrame) -> DataFrame:
    """Return the messages published at or before the batch's starting watermark.

    Only these can have a duplicate or a newer version in an earlier batch.
    """
    return messages.filter(to_millis("publish_time") <= batch.start_micros // 1000)


@dataclass(frozen=True)
class UnarchivedMessages:
    """Deduplicates messages within the batch and against all of ``archive``, adding ``event_date``."""

    archive: AppendTable

    def __call__(self, batch: MicroBatch) -> DataFrame:
        messages = batch.rows.withColumn("event_date", utc_date("event_time"))
        new_messages = messages.distinct()
        possible_duplicates = _filter_behind_watermark(batch, messages)
        event_dates, min_time, max_time = possible_duplicates.selectExpr(
            "collect_set(event_date)",
            "string(min(publish_time))",
            "string(max(publish_time))",
        ).first()
        if event_dates:
            time_filter = f"publish_time BETWEEN TIMESTAMP_NTZ '{min_time}' AND TIMESTAMP_NTZ '{max_time}'"
            archived = (
                self.archive.read()
                .filter(F.col("event_date").isin(event_dates))
                .filter(time_filter)
            )
            new_messages = new_messages.join(archived, "message_id", "anti")
        return new_messages.hint("rebalance", "event_date")


@dataclass(frozen=True)
class LatestVersions:
    """Returns the batch's latest message per incident, unless ``current`` has it or a newer one."""

    current: KeyedTable

    def __call__(self, batch: MicroBatch) -> DataFrame:
        latest = get_latest_versions(batch.rows)
        possibly_stale = _filter_behind_watermark(batch, batch.rows)
        if batch.number == 0 or possibly_stale.isEmpty():
            return latest
        existing = self.current.read(matching=possibly_stale).alias("known")
        is_stale = F.expr(
            """sent.pdid = known.pdid
            AND (sent.publish_time, sent.message_id) <= (known.publish_time, known.message_id)"""
        )
        return latest.alias("sent").join(existing, is_stale, "left_anti")


@dataclass(frozen=True)
class RunningClosestPair:
    """Recomputes the closest pair over all messages so far for each window that the batch updates.

    Pairs of messages about the same incident are excluded.
    """

    key: str
    policy: LatenessPolicy
    history: HistoryTable

    def __call__(self, batch: MicroBatch) -> DataFrame:
        group_cols = [self.key, *WINDOW]
        admitted = self.policy.admit(batch.rows, self.policy.watermark(batch.arrival))
        slot = to_micros("window_end").alias("slot_micros")
        new_rows = admitted.select(
            group_key(group_cols), slot, "message_id", "pdid", "point"
        )
        updated_groups = new_rows.select("group").distinct()
        history_rows = join_summary(
            self.history.before(batch, new_rows, new_rows),
            updated_groups,
            "group",
            "semi",
        )
        batch.aside(self.history.add, batch, new_rows)
        messages = new_rows.union(history_rows).select(
            "group.*", "message_id", "pdid", "point"
        )
        incident_key = F.expr("coalesce(string(pdid), concat('message ', message_id))")
        pairs = closest_pair(messages, group_cols, "message_id", differing=incident_key)
        return pairs.withColumnsRenamed({"members": "messages", "km": "min_distance"})


@dataclass(frozen=True)
class ProximityAlerts:
    """Finds new pairs of messages about different incidents that are close in space and time."""

    km: float
    gap_seconds: int
    history: HistoryTable

    def __call__(self, batch: MicroBatch) -> DataFrame:
        event_micros = to_micros("event_time")
        gap_micros = self.gap_seconds * MICROS_PER_SECOND
        slot = (event_micros - F.pmod(event_micros, F.lit(gap_micros))).alias(
            "slot_micros"
        )
        new_rows = batch.rows.select(slot, "message_id", "pdid", "event_time", "point")
        adjacent_slots = f"explode(sequence(slot_micros - {gap_micros}, slot_micros + {gap_micros}, {gap_micros}L))"
        history_rows = self.history.before(
            batch, new_rows, new_rows.selectExpr(f"{adjacent_slots} AS slot_micros")
        )
        batch.aside(self.history.add, batch, new_rows)
        return find_nearby_pairs(
            new_rows,
            self.km,
            self.gap_seconds,
            "pdid",
            "message_id",
            earlier=history_rows,
        )
