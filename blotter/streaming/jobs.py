"""Streaming job factories. Each takes a session and a :class:`JobConfig` and returns an unstarted job.

Unless documented otherwise, a job counts duplicate deliveries, reads the event time from the
``timestamp`` attribute, and has an allowed lateness of one day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas, settings
from blotter.functions.times import DAY, MINUTE, WEEK
from blotter.operators import extents
from blotter.operators.lateness import LatenessPolicy
from blotter.operators.windows import WINDOW, MergeableAggregate
from blotter.sources.messages import MessageDecoder
from blotter.sources.sinks import AppendTable, KeyedTable
from blotter.storage import SharedPath, empty_dataframe
from blotter.streaming import aggregates, running, standing, targets, timers
from blotter.streaming.counting import (
    CountPanes,
    DelayedCountPanes,
    build_count_operator,
)
from blotter.streaming.history import HistoryTable
from blotter.streaming.job import JobConfig
from blotter.streaming.message_job import MessageJob, Output, deduplicate_messages
from blotter.streaming.panes import (
    BufferedPanes,
    SamplePanes,
    SummaryPanes,
    closest_messages,
)
from blotter.streaming.stateful import StatefulJob

DISTRICT = "pddistrict"
CATEGORY = "category"
ADDRESS = "address"

TEN_SECONDS = LatenessPolicy(window_seconds=10, lateness_seconds=DAY)
MINUTES = LatenessPolicy(window_seconds=MINUTE, lateness_seconds=DAY)
MINUTES_FOR_A_WEEK = LatenessPolicy(window_seconds=MINUTE, lateness_seconds=WEEK)
DAYS_ON_TIME = LatenessPolicy(window_seconds=DAY, lateness_seconds=0)

# Number of late messages that trigger a correction in the 10-second tables.
COUNT_PANE_SIZES = {DISTRICT: 1, CATEGORY: 5}
PAIR_PANE_SIZE = 10

_SHARDS_PER_PARTITION = 32
_DISTRICT_WINDOW = [DISTRICT, "window_start"]
_MEASURED_MESSAGES = partial(extents.measured, id_column="message_id")


def _open_append_table(
    spark: SparkSession,
    config: JobConfig,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> AppendTable:
    return AppendTable(
        spark, config.target, schema, partition_by, config.max_rows_per_file
    )


def _open_history_table(
    spark: SparkSession, config: JobConfig, policy: LatenessPolicy
) -> HistoryTable:
    retention_seconds = policy.lateness_seconds + policy.delay_seconds
    return HistoryTable(spark, f"{config.checkpoint}/history", retention_seconds)


def _build_count_job(
    spark: SparkSession,
    config: JobConfig,
    policy: LatenessPolicy,
    step: CountPanes | DelayedCountPanes,
    schema: StructType,
    time_attribute: str = "timestamp",
) -> MessageJob:
    decoder = MessageDecoder([step.key], time_attribute)
    output = Output(step, _open_append_table(spark, config, schema))
    return MessageJob(
        spark,
        config,
        decoder,
        output,
        build_count_operator(policy, step),
        policy.deadline(),
    )


def _build_deduplicated_job(
    spark: SparkSession,
    config: JobConfig,
    decoder: MessageDecoder,
    output: Output,
    deadline: Column,
) -> MessageJob:
    return MessageJob(
        spark, config, decoder, output, deduplicate_messages(deadline), deadline
    )


def district_counts_10s(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append 10-second counts per district, and one correction for each late message."""
    step = CountPanes(DISTRICT, COUNT_PANE_SIZES[DISTRICT])
    return _build_count_job(
        spark, config, TEN_SECONDS, step, targets.window_values_schema(DISTRICT)
    )


def category_counts_10s(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append 10-second counts per category, and a correction for every five late messages."""
    step = CountPanes(CATEGORY, COUNT_PANE_SIZES[CATEGORY])
    return _build_count_job(
        spark, config, TEN_SECONDS, step, targets.window_values_schema(CATEGORY)
    )


def fanout_counts(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Write 10-second counts to ``<target>_pddistrict`` and ``<target>_category`` from one query."""
    outputs = {}
    for key, pane_size in COUNT_PANE_SIZES.items():
        output_config = replace(config, target=f"{config.target}_{key}")
        table = _open_append_table(
            spark, output_config, targets.window_values_schema(key)
        )
        outputs[key] = Output(CountPanes(key, pane_size), table)
    operator = build_count_operator(
        TEN_SECONDS, *(output.step for output in outputs.values())
    )
    decoder = MessageDecoder(list(outputs))
    return MessageJob(spark, config, decoder, outputs, operator, TEN_SECONDS.deadline())


def district_counts_60s(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append per-minute district counts by the ``ts`` attribute, with a week of allowed lateness.

    Late messages are buffered for 60 seconds of publish time before each correction.
    """
    step = DelayedCountPanes(DISTRICT, gather_seconds=MINUTE)
    return _build_count_job(
        spark, config, MINUTES_FOR_A_WEEK, step, targets.PANE_COUNTS, "ts"
    )


def wall_clock_corrections(
    spark: SparkSession, config: JobConfig, wait_seconds: float = MINUTE
) -> StatefulJob:
    """Append per-minute counts by ``ts``, and corrections on a processing-time timer, even if idle."""
    window_kwargs = {"key": DISTRICT, "policy": MINUTES_FOR_A_WEEK}
    timing_kwargs = {"wait_seconds": wait_seconds, "time_attribute": "ts"}
    return StatefulJob(
        spark,
        config,
        partial(timers.timed_counts, **window_kwargs, **timing_kwargs),
        _open_append_table(spark, config, targets.TIMED_COUNTS),
        output_mode="append",
        leftovers=partial(timers.pending_counts, **window_kwargs),
        timer_seconds=wait_seconds,
    )


def accumulating_counts(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append per-minute district counts, and the updated total after every five late messages."""
    return _build_count_job(
        spark, config, MINUTES, CountPanes(DISTRICT, 5), targets.PANE_TOTALS
    )


def daily_final_counts(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append each district's count once, when the daily window closes; late messages are dropped."""
    return _build_count_job(
        spark, config, DAYS_ON_TIME, CountPanes(DISTRICT, 1), targets.FINAL_COUNTS
    )


def district_sample_60s(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append a random sample of three messages per district and minute.

    An updated sample is emitted after every five late messages. The event time is
    ``Text.timestamp``, and messages are deduplicated.
    """
    step = SamplePanes(
        DISTRICT, MINUTES, 5, _open_history_table(spark, config, MINUTES), k=3
    )
    output = Output(
        step, _open_append_table(spark, config, targets.PANE_SAMPLES), holds_back=True
    )
    decoder = MessageDecoder(time_attribute="Text.timestamp")
    return _build_deduplicated_job(spark, config, decoder, output, MINUTES.deadline())


def closest_pair_10s(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append the closest pair of messages per district and 10-second window.

    Every ten late messages form a pane with its own closest pair. The event time is
    ``Text.timestamp``, and messages are deduplicated.
    """
    history = _open_history_table(spark, config, TEN_SECONDS)
    step = BufferedPanes(
        DISTRICT,
        TEN_SECONDS,
        PAIR_PANE_SIZE,
        history,
        closest_messages,
        takes_largest=True,
    )
    output = Output(
        step, _open_append_table(spark, config, targets.PANE_PAIRS), holds_back=True
    )
    decoder = MessageDecoder(time_attribute="Text.timestamp", located=True)
    return _build_deduplicated_job(
        spark, config, decoder, output, TEN_SECONDS.deadline()
    )


def custom_aggregate(
    spark: SparkSession,
    config: JobConfig,
    aggregate: MergeableAggregate | None = None,
    row_function: Callable[[DataFrame], DataFrame] = _MEASURED_MESSAGES,
    decoder: MessageDecoder = MessageDecoder(
        [DISTRICT], "Text.timestamp", located=True
    ),
    key: str = DISTRICT,
    policy: LatenessPolicy = MINUTES,
    pane_size: int = 5,
    accumulating: bool = True,
) -> MessageJob:
    """Append a user-defined aggregate per pane; defaults to the extent per district and minute.

    ``decoder`` determines the input columns of ``row_function``, which must include the key.
    """
    aggregate = aggregate or extents.extent_aggregate()
    history = _open_history_table(spark, config, policy)
    step = SummaryPanes(
        key, policy, pane_size, history, aggregate, row_function, accumulating
    )
    empty_messages = policy.admit(
        decoder.decode(empty_dataframe(spark, schemas.MESSAGES))
    )
    rows = row_function(empty_messages.withColumn("pane_index", F.lit(0)))
    output_schema = aggregate.over(rows, [key, *WINDOW, "pane_index"]).schema
    output = Output(
        step, _open_append_table(spark, config, output_schema), holds_back=True
    )
    return MessageJob(spark, config, decoder, output, deadline=policy.deadline())


def closest_pair_restated(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Upsert the closest pair per district and minute, recomputing it when late messages arrive.

    The event time is ``Text.timestamp``, and messages are deduplicated.
    """
    step = running.RunningClosestPair(
        DISTRICT, MINUTES, _open_history_table(spark, config, MINUTES)
    )
    output = Output(
        step, KeyedTable(spark, config.target, targets.WINDOW_PAIRS, _DISTRICT_WINDOW)
    )
    decoder = MessageDecoder([DISTRICT, "pdid"], "Text.timestamp", located=True)
    return _build_deduplicated_job(spark, config, decoder, output, MINUTES.deadline())


def proximity_alerts(
    spark: SparkSession, config: JobConfig, km: float = 0.05, gap_seconds: int = MINUTE
) -> MessageJob:
    """Append one alert per pair of reports of different incidents that are close in space and time."""
    history = HistoryTable(spark, f"{config.checkpoint}/history", DAY + 2 * gap_seconds)
    step = running.ProximityAlerts(km, gap_seconds, history)
    output = Output(step, _open_append_table(spark, config, targets.NEARBY_PAIRS))
    decoder = MessageDecoder(["pdid"], located=True, identified=True)
    deadline = F.expr("event_time + INTERVAL 1 DAY + INTERVAL 1 MICROSECOND")
    return _build_deduplicated_job(spark, config, decoder, output, deadline)


def message_archive(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Archive deduplicated messages as typed rows partitioned by event date, with no lateness limit."""
    table = _open_append_table(
        spark, config, targets.ARCHIVE, partition_by=["event_date"]
    )
    return MessageJob(
        spark,
        config,
        MessageDecoder(),
        Output(running.UnarchivedMessages(table), table),
    )


def incident_upsert(
    spark: SparkSession, config: JobConfig, incidents: DataFrame
) -> MessageJob:
    """Seed the target with ``incidents``, then upsert each message as a full record."""
    table = KeyedTable(spark, config.target, targets.DECODED, ["pdid"])
    null_metadata = (
        "CAST(NULL AS BIGINT) AS message_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS publish_time",
    )
    table.upsert(
        incidents.select(schemas.INCIDENTS.names)
        .distinct()
        .selectExpr("*", *null_metadata),
        0,
    )
    output = Output(running.LatestVersions(table), table)
    return MessageJob(spark, config, MessageDecoder(identified=True), output)


def revised_counts(spark: SparkSession, config: JobConfig) -> MessageJob:
    """Append signed deltas to daily district counts as incidents are revised, with no lateness limit.

    The number of state shards is derived from the partition count on the first run and persisted
    in the checkpoint.
    """
    shard_count_path = SharedPath(spark, f"{config.checkpoint}/shards")
    if not shard_count_path.exists():
        num_partitions = config.state_partitions or settings.get_shuffle_partitions(
            spark
        )
        shard_count_path.write_text(str(_SHARDS_PER_PARTITION * num_partitions))
    operator = standing.revisions(DISTRICT, int(shard_count_path.read_text()))
    decoder = MessageDecoder([DISTRICT, "resolution", "pdid"], identified=True)
    table = _open_append_table(spark, config, targets.COUNT_CHANGES)
    output = Output(partial(standing.count_changes, key=DISTRICT), table)
    return MessageJob(spark, config, decoder, output, operator)


def running_sample(spark: SparkSession, config: JobConfig, k: int = 5) -> MessageJob:
    """Maintain a sample of ``k`` messages per category over the whole stream, ignoring event time."""
    table = KeyedTable(
        spark, config.target, targets.CATEGORY_SAMPLES, [CATEGORY, "slot"]
    )
    decoder = MessageDecoder([CATEGORY, "pdid"], time_attribute=None)
    output = Output(lambda batch: batch.rows, table)
    return MessageJob(
        spark, config, decoder, output, standing.running_sample(CATEGORY, k)
    )


def frequent_addresses(
    spark: SparkSession, config: JobConfig, counters: int = 1000
) -> MessageJob:
    """Track the most frequent addresses (heavy hitters) over the whole stream in bounded memory.

    The result includes every address whose relative frequency exceeds ``1 / counters``.
    """
    table = KeyedTable(spark, config.target, targets.FREQUENT_ADDRESSES, ["column"])
    decoder = MessageDecoder([ADDRESS], time_attribute=None)
    output = Output(lambda batch: batch.rows, table)
    return MessageJob(
        spark,
        config,
        decoder,
        output,
        standing.frequent_items_summary(ADDRESS, counters),
    )


def running_count_upsert(spark: SparkSession, config: JobConfig) -> StatefulJob:
    """Upsert a running count per district and minute by ``ts``, with a week of allowed lateness."""
    plan = partial(
        aggregates.running_counts,
        key=DISTRICT,
        policy=MINUTES_FOR_A_WEEK,
        time_attribute="ts",
    )
    table = KeyedTable(spark, config.target, targets.RUNNING_COUNTS, _DISTRICT_WINDOW)
    return StatefulJob(spark, config, plan, table)


def complete_counts(spark: SparkSession, config: JobConfig) -> StatefulJob:
    """Upsert counts per district and minute without dropping late data; for bounded backfills."""
    plan = partial(aggregates.complete_counts, key=DISTRICT, window_seconds=MINUTE)
    table = KeyedTable(spark, config.target, targets.WINDOW_COUNTS, _DISTRICT_WINDOW)
    return StatefulJob(spark, config, plan, table)


def sliding_counts(spark: SparkSession, config: JobConfig) -> StatefulJob:
    """Upsert district counts over five-minute windows that slide every minute."""
    plan = partial(
        aggregates.sliding_counts,
        key=DISTRICT,
        window_seconds=5 * MINUTE,
        slide_seconds=MINUTE,
        max_delay_seconds=DAY,
    )
    table = KeyedTable(spark, config.target, targets.WINDOW_COUNTS, _DISTRICT_WINDOW)
    return StatefulJob(spark, config, plan, table)


def distinct_incident_counts(spark: SparkSession, config: JobConfig) -> StatefulJob:
    """Upsert the count of distinct incidents per district and minute, deduplicated by ``pdid``."""
    plan = partial(
        aggregates.distinct_counts, key=DISTRICT, policy=MINUTES, identity="pdid"
    )
    table = KeyedTable(spark, config.target, targets.WINDOW_COUNTS, _DISTRICT_WINDOW)
    return StatefulJob(
        spark, config, plan, table, query_settings=settings.ROCKSDB_STATE
    )


def spike_alerts(
    spark: SparkSession, config: JobConfig, incidents: DataFrame
) -> StatefulJob:
    """Upsert hourly district counts that are at least five and far above the baseline.

    Messages are deduplicated. The baseline is computed from ``incidents`` on the first run and
    persisted in the checkpoint.
    """
    baseline_path = SharedPath(spark, f"{config.checkpoint}/expected")
    if not baseline_path.exists():
        with baseline_path.staged() as staging_dir:
            aggregates.compute_hourly_baseline(incidents, DISTRICT).write.parquet(
                staging_dir.path
            )
    plan = partial(
        aggregates.spikes,
        usual=spark.read.parquet(baseline_path.path),
        key=DISTRICT,
        lateness_seconds=DAY,
        min_count=5,
        sigmas=3,
    )
    table = KeyedTable(spark, config.target, targets.SPIKES, _DISTRICT_WINDOW)
    return StatefulJob(
        spark, config, plan, table, query_settings=settings.ROCKSDB_STATE
    )


def address_sessions(spark: SparkSession, config: JobConfig) -> StatefulJob:
    """Append session windows per address, with a ten-minute inactivity gap.

    A session is written once no late message can extend it or merge it with another. Messages are
    deduplicated.
    """
    return StatefulJob(
        spark,
        config,
        partial(
            aggregates.sessions,
            key=ADDRESS,
            gap_seconds=10 * MINUTE,
            max_delay_seconds=DAY,
        ),
        _open_append_table(spark, config, targets.SESSIONS),
        output_mode="append",
        leftovers=partial(aggregates.open_sessions, key=ADDRESS),
        emits_on_watermark=True,
        query_settings={**settings.ROCKSDB_STATE, **aggregates.LOCAL_SESSION_MERGE},
    )


def feed_health(spark: SparkSession, config: JobConfig) -> StatefulJob:
    """Upsert hourly counts of the deliveries that the 10-second jobs reject, drop or accept."""
    plan = partial(aggregates.delivery_outcomes, policy=TEN_SECONDS)
    table = KeyedTable(spark, config.target, targets.FEED_HEALTH, ["hour_start"])
    return StatefulJob(spark, config, plan, table)
