"""Decoding and data quality checks for the message log and the incidents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.operators import quality
from blotter.operators.records import deduplicate_incidents
from blotter.operators.recovery import recover_messages
from blotter.operators.revisions import build_revision_history
from blotter.sources.messages import MessageDecoder
from blotter.sources.sinks import AppendTable
from blotter.sources.tables import read_incidents, read_messages
from blotter.storage import scratch_path, store

REVISED_FIELDS = ("pddistrict", "category", "resolution", "location")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed incident rows and drop duplicates."""
    decoded = MessageDecoder().decode(read_messages(spark, data_dir))
    return decoded.select(
        "message_id",
        "event_time",
        *(name for name in schemas.INCIDENTS.names if name != "event_time"),
    ).distinct()


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with an invalid payload, time or location, and return one row each."""
    quarantine = AppendTable(
        spark, scratch_path(spark, "quarantine"), schemas.QUARANTINE
    )
    inspected = MessageDecoder([], located=True).inspect(read_messages(spark, data_dir))
    quarantine.append(quality.get_rejected_deliveries(inspected))
    rejects = quality.deduplicate_rejects(quarantine.read())
    return rejects.select(
        "message_id", "publish_time", "reason", "deliveries", "payload"
    )


def time_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily parse outcomes and mismatch counts for the three timestamp attributes."""
    return quality.audit_time_attributes(read_messages(spark, data_dir))


def parsed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incident's location into coordinates, with a status that explains any failure."""
    classified = quality.classify_locations(read_incidents(spark, data_dir))
    return deduplicate_incidents(classified, "status", "lat", "lon")


def incident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per district, the duplicates and invalid values that distort counts and distances."""
    return quality.count_incident_faults(read_incidents(spark, data_dir), "pddistrict")


def feed_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table-only, feed-only, changed and unchanged incidents per day."""
    incidents = read_incidents(spark, data_dir)
    messages = read_messages(spark, data_dir)
    return quality.reconcile(incidents, messages, REVISED_FIELDS)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish rejected messages with a recoverable event time and report each reject's outcome."""
    base_dir = scratch_path(spark, "recovery")
    incidents = read_incidents(spark, data_dir)
    messages = read_messages(spark, data_dir)
    return recover_messages(
        messages, incidents, f"{base_dir}/feed", f"{base_dir}/quarantine"
    )


def incident_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new SCD Type 2 table with every incident version and its validity interval."""
    incidents = read_incidents(spark, data_dir)
    messages = read_messages(spark, data_dir)
    versions = build_revision_history(incidents, messages, REVISED_FIELDS)
    return store(versions, scratch_path(spark, "revisions"))
