"""Tests for streaming job emission timing and recovery from restarts and failures."""

from __future__ import annotations

import hashlib
import json
import time
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas, settings, storage
from blotter.functions.times import DAY
from blotter.sources.logs import JsonLog
from blotter.sources.messages import MessageDecoder
from blotter.sources.sinks import AppendTable, SchemaMismatchError
from blotter.storage import materialize
from blotter.streaming import aggregates, jobs
from blotter.streaming.history import HistoryTable
from blotter.streaming.job import StreamJob
from blotter.streaming.message_job import MessageJob, Output
from blotter.streaming.panes import BufferedPanes
from blotter.streaming.replay import replay
from tests.comparing import assert_same_rows, collect_rows
from tests.feeds import FileStreamSource, at, create_df, make_message


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(tmp_path)


@pytest.fixture
def deliver(spark, feed):
    """Publish messages, run a new job instance on all available input, and return the job."""

    def publish_and_run(make_job, *messages, **options):
        feed.publish(*messages)
        job = make_job(spark, feed.config(**options))
        job.catch_up()
        return job

    return publish_and_run


@pytest.fixture
def stored(monkeypatch):
    """Record the columns and row count of each intermediate table, in write order."""
    tables, original_store = [], storage.store

    def store_and_count(df, path):
        written_df = original_store(df, path)
        tables.append((written_df.columns, written_df.count()))
        return written_df

    monkeypatch.setattr(storage, "store", store_and_count)
    return tables


def make_heartbeat_message(publish_time: float) -> dict:
    """Build a message with a null payload that only advances the watermark."""
    return {
        **make_message(-round(publish_time * 1000), 0, publish_time),
        "payload": None,
    }


def collect_first_window_panes(job, *columns) -> list[tuple]:
    panes_df = job.read().filter("window_start = TIMESTAMP_NTZ '2024-01-01'")
    return collect_rows(panes_df.sort("pane_index").select("pane_index", *columns))


def test_panes_are_emitted_only_when_closed(deliver):
    def deliver_and_collect(*messages):
        return collect_first_window_panes(
            deliver(jobs.category_counts_10s, *messages), "value", "late"
        )

    assert deliver_and_collect(make_message(1, 1, 2), make_message(2, 9, 12.999)) == []
    assert deliver_and_collect(*(make_message(n, 3, 13) for n in range(3, 7))) == [
        (0, 2, False)
    ]
    closed_panes = [(0, 2, False), (1, 5, True)]
    assert (
        deliver_and_collect(make_message(7, 4, 20), make_message(8, 5, DAY + 12.999))
        == closed_panes
    )
    assert deliver_and_collect(make_message(9, 6, DAY + 13)) == [
        *closed_panes,
        (2, 1, True),
    ]


def test_steps_after_stateful_operator_use_adaptive_execution(spark, deliver, capsys):
    def make_explain_job(spark, config):
        job = jobs.district_sample_60s(spark, config)
        table = job.outputs["target"].table
        job.outputs["target"] = Output(
            lambda batch: batch.rows.distinct().explain(), table
        )
        return job

    deliver(make_explain_job, make_message(1, 1, 2))
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_close_flushes_open_panes_once_and_prevents_restart(spark, feed, deliver):
    job = deliver(
        jobs.accumulating_counts,
        make_message(1, 1, 2),
        make_message(2, 2, 70),
        make_message(3, 70, 71),
    )
    job.close()
    jobs.accumulating_counts(spark, feed.config()).close()
    assert_same_rows(
        job.read().select("window_start", "pane_timing", "total"),
        [(at(0), "ON_TIME", 1), (at(0), "LATE", 2), (at(60), "ON_TIME", 1)],
    )
    with pytest.raises(RuntimeError, match="closed"):
        job.catch_up()


def test_late_messages_are_buffered_for_one_minute_of_publish_time(deliver):
    def deliver_and_collect(*messages):
        return collect_first_window_panes(
            deliver(jobs.district_counts_60s, *messages), "count"
        )

    assert deliver_and_collect(make_message(1, 0, 100), make_message(2, 0, 130)) == []
    assert deliver_and_collect(
        make_message(3, 0, 159.999), make_message(4, 0, 160), make_message(5, 0, 219)
    ) == [(1, 3)]
    assert deliver_and_collect(make_heartbeat_message(220)) == [(1, 3), (2, 2)]
    assert deliver_and_collect(
        make_message(6, 0, 500), make_heartbeat_message(600)
    ) == [(1, 3), (2, 2), (3, 1)]


def test_out_of_order_message_emits_late_pane_not_second_on_time_pane(deliver):
    deliver(jobs.district_counts_10s, make_message(1, 1, 2), make_heartbeat_message(50))
    job = deliver(jobs.district_counts_10s, make_message(2, 1, 3))
    assert collect_first_window_panes(job, "value") == [(0, 1), (1, 1)]


def test_closest_pair_pane_contains_both_records_and_distance(deliver):
    near = "(41.301, -141.5)"
    nearer = "(41.3001, -141.5)"
    deliver(
        jobs.closest_pair_10s,
        make_message(1, 1, 1, address="A"),
        make_message(2, 2, 2, location=near),
    )
    duplicate = make_message(2, 2, 2, location=near)
    invalid = make_message(4, 3, 3, location="n/a")
    job = deliver(
        jobs.closest_pair_10s,
        duplicate,
        make_message(3, 3, 3, location=nearer),
        invalid,
        make_heartbeat_message(13),
    )
    (pane,) = job.read().collect()
    assert (pane.first.address, pane.second.location) == ("A", nearer)
    assert (
        pane.first.min_distance
        == pane.second.min_distance
        == pytest.approx(0.011106, abs=1e-6)
    )
    assert {row.reason for row in job.quarantine.read().collect()} == {
        "bad_point",
        "bad_payload",
    }


def test_custom_aggregate_runs_on_each_pane(deliver):
    def aggregate_max_pdid(messages_df, pane_columns):
        return messages_df.groupBy(pane_columns).agg(F.max("pdid").alias("highest"))

    def make_job(spark, config):
        schema = StructType.fromDDL(
            "window_start timestamp_ntz, pane_index int, highest long"
        )
        history = HistoryTable(spark, f"{config.checkpoint}/history", 2 * DAY)
        step = BufferedPanes(
            "pddistrict", jobs.TEN_SECONDS, 2, history, aggregate_max_pdid
        )
        output = Output(
            step, AppendTable(spark, config.target, schema), holds_back=True
        )
        return MessageJob(spark, config, MessageDecoder(["pddistrict", "pdid"]), output)

    deliver(
        make_job,
        make_message(1, 1, 1),
        make_message(5, 1, 20),
        make_message(2, 1, 21),
        make_message(9, 1, 22),
    )
    job = deliver(make_job, make_message(3, 1, 23), make_message(4, 1, 24))
    job.close()
    assert collect_first_window_panes(job, "highest") == [
        (0, 1),
        (1, 5),
        (2, 9),
        (3, 4),
    ]


def test_long_running_job_prunes_expired_history(spark, feed, tmp_path):
    job = jobs.proximity_alerts(spark, feed.config())
    for day in (0, 3, 6):
        future_messages = [make_message(1, 6 * DAY, 0)] if day == 0 else []
        feed.publish(make_message(10 + day, day * DAY, day * DAY), *future_messages)
        job.catch_up()
    assert collect_rows(job.read()) == [(1, 16, 0.0, 0.0)]
    history_df = spark.read.parquet(f"{tmp_path}/checkpoint/history").select(
        "message_id"
    )
    assert_same_rows(history_df, [(1,), (13,), (16,)])
    assert len(list((tmp_path / "checkpoint" / "history").glob("period=*"))) == 2


def test_invalid_messages_are_quarantined_unchanged_and_valid_rows_are_logged(
    deliver, tmp_path
):
    invalid_messages = [
        {**make_message(1, 0, 0), "payload": "{"},
        {**make_message(2, 0, 0), "attributes": {"a": "b"}},
    ]
    decoded, emitted = [], []
    job = deliver(
        jobs.district_counts_10s,
        *invalid_messages,
        *(make_message(n, 0, 20) for n in (3, 4, 5)),
        quarantine=str(tmp_path / "rejects"),
        max_rows_per_file=1,
        log_decoded=lambda df, _: decoded.extend(df.collect()),
        log_emitted=lambda df, _: emitted.extend(df.collect()),
    )
    quarantined = (
        job.spark.read.parquet(str(tmp_path / "rejects")).sort("message_id").collect()
    )
    assert [row.asDict() for row in quarantined] == [
        {**invalid_messages[0], "reason": "bad_payload"},
        {**invalid_messages[1], "reason": "bad_time"},
    ]
    assert sorted(row.message_id for row in decoded) == [3, 4, 5]
    assert sorted(emitted) == sorted(job.read().collect())
    assert len(job.read().inputFiles()) == 3


def test_log_writes_each_batch_once_as_standard_json(spark, tmp_path, capsys):
    log = JsonLog(spark, str(tmp_path / "log"), echo=5)
    schema = "a string, b array<struct<c: double>>"
    df = create_df(spark, [('é "x"\n', [(float("nan"),), (1.5,)])], schema)
    for _ in range(2):
        log(df, "batch")
    (line,) = capsys.readouterr().out.splitlines()
    assert json.loads(line) == {"a": 'é "x"\n', "b": [{}, {"c": 1.5}]}
    assert collect_rows(log.read()) == [(line,)]


def test_message_dropped_only_for_arriving_out_of_order_is_quarantined(deliver):
    deliver(jobs.district_counts_10s, make_message(1, 3 * DAY, 3 * DAY))
    job = deliver(
        jobs.district_counts_10s, make_message(2, 0, 1), make_message(3, 0, 2 * DAY)
    )
    assert collect_first_window_panes(job) == []
    (quarantined,) = job.quarantine.read().collect()
    assert quarantined.asDict() == {**make_message(2, 0, 1), "reason": "out_of_order"}


@pytest.mark.parametrize("make_job", [jobs.message_archive, jobs.district_sample_60s])
def test_message_redelivered_hours_later_is_deduplicated(deliver, make_job):
    deliver(
        make_job,
        make_message(1, 0, 1),
        make_message(2, 0, 2),
        make_heartbeat_message(DAY / 2),
    )
    job = deliver(make_job, make_message(1, 0, 1))
    job.close()
    assert_same_rows(job.read().select("message_id"), [(1,), (2,)])


def test_batch_updates_only_affected_state_and_evicts_expired_state(spark, feed):
    def run_and_count_state_rows(*messages) -> tuple[int, int]:
        feed.publish(*messages)
        query = jobs.district_counts_60s(spark, feed.config()).start(availableNow=True)
        query.awaitTermination()
        state_metrics = [
            progress.stateOperators[0] for progress in query.recentProgress
        ]
        return (
            sum(metrics.numRowsUpdated for metrics in state_metrics),
            state_metrics[-1].numRowsTotal,
        )

    assert (
        run_and_count_state_rows(
            *(make_message(n, 0, 100, pddistrict=str(n)) for n in range(50))
        )[1]
        == 50
    )
    assert run_and_count_state_rows(make_message(50, 0, 101, pddistrict="7")) == (1, 50)
    assert run_and_count_state_rows(make_heartbeat_message(9 * DAY))[1] == 0


@pytest.mark.parametrize(
    "accumulating, points", [(True, [1, 3, 4]), (False, [1, 2, 1])]
)
def test_mergeable_aggregate_stores_only_partial_aggregates(
    spark, deliver, tmp_path, accumulating, points
):
    make_job = partial(jobs.custom_aggregate, pane_size=2, accumulating=accumulating)
    deliver(make_job, make_message(2**53, 1, 1), make_message(2**53 + 1, 2, 70))
    job = deliver(make_job, make_message(5, 3, 71), make_message(2**53 + 3, 4, 72))
    job.close()
    max_ids = [2**53, 2**53 + 1, 2**53 + 3]
    assert collect_first_window_panes(job, "points", "max_id") == list(
        zip(range(3), points, max_ids)
    )
    assert (
        "message_id" not in spark.read.parquet(f"{tmp_path}/checkpoint/history").columns
    )


def test_target_schema_mismatch_raises(spark, feed):
    spark.range(1).write.parquet(feed.config().target)
    with pytest.raises(SchemaMismatchError):
        jobs.district_counts_60s(spark, feed.config())


@pytest.mark.parametrize(
    "make_job",
    [
        jobs.district_counts_10s,
        jobs.revised_counts,
        jobs.proximity_alerts,
        jobs.running_count_upsert,
    ],
)
def test_output_is_exactly_once_after_post_write_crash(
    spark, feed, deliver, tmp_path, monkeypatch, make_job
):
    original_emit = StreamJob._emit

    def emit_and_crash(*args):
        original_emit(*args)
        raise OSError("power cut")

    deliver(make_job, make_message(1, 1, 2), make_message(2, 2, 20))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamJob, "_emit", emit_and_crash)
        deliver(
            make_job,
            make_message(3, 3, 30),
            make_message(4, 4, 31, pdid=1, pddistrict="SOUTH"),
        )
    resumed_job = deliver(make_job, make_message(5, 5, 40))

    paths = {name: str(tmp_path / f"calm-{name}") for name in ("target", "checkpoint")}
    baseline_job = make_job(
        spark, feed.config(**paths, source_options={"maxFilesPerTrigger": "1"})
    )
    baseline_job.catch_up()
    assert not baseline_job.read().isEmpty()
    assert_same_rows(resumed_job.read(), collect_rows(baseline_job.read()))


def test_batch_is_retried_after_history_write_failure(deliver, monkeypatch):
    def crash(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HistoryTable, "add", crash)
        deliver(
            jobs.closest_pair_10s,
            make_message(1, 1, 2),
            make_message(2, 2, 3),
            make_message(3, 21, 22),
        )
    pairs_df = deliver(
        jobs.closest_pair_10s, make_message(4, 22, 23), make_message(5, 41, 42)
    ).read()
    assert_same_rows(pairs_df.select("first_id", "second_id"), [(1, 2), (3, 4)])


def test_interrupted_replay_resumes_from_checkpoint(spark, feed):
    feed.publish(*(make_message(n, 0, 20 + n) for n in reversed(range(30))))
    batch_sizes = []

    def fail_on_second_batch(df, _):
        batch_sizes.append(df.count())
        if len(batch_sizes) == 2:
            raise OSError("stopped")

    config = feed.config(log_decoded=fail_on_second_batch)
    with pytest.raises(StreamingQueryException):
        replay(jobs.district_counts_10s, spark, config)
    job = replay(jobs.district_counts_10s, spark, config)
    assert batch_sizes == [10, 10, 10, 10]
    assert collect_first_window_panes(job) == [(index,) for index in range(1, 31)]


@pytest.fixture
def flood(spark, feed):
    """Publish 30,000 messages for one window (three batches); yield their IDs in stream order."""
    arrivals = sorted((10 + n // 100, n * 7919 % 30_011) for n in range(30_000))
    feed.publish(
        *(
            make_message(message_id, 5, publish_time)
            for publish_time, message_id in arrivals
        )
    )
    with settings.overridden(spark, {settings.ROWS_PER_TASK: "5000"}):
        yield [message_id for _, message_id in arrivals]


def test_hot_window_emits_every_correction(spark, feed, flood):
    job = replay(jobs.district_counts_10s, spark, feed.config())
    on_time_count = 300
    corrections = [(index + 1, 1) for index in range(len(flood) - on_time_count)]
    assert collect_first_window_panes(job, "value") == [
        (0, on_time_count),
        *corrections,
    ]


def test_hot_window_sample_matches_reservoir_sampling(spark, feed, flood):
    on_time_count, reservoir, expected = 5300, [], []
    for n_seen, message_id in enumerate(flood, 1):
        priority = hashlib.md5(f"42:{message_id}".encode()).hexdigest()
        reservoir = sorted([*reservoir, (priority, message_id)])[:3]
        if n_seen >= on_time_count and n_seen % 5 == 0:
            pane_index = (n_seen - on_time_count) // 5
            expected += [
                (pane_index, slot, n_seen, sampled_id)
                for slot, (_, sampled_id) in enumerate(reservoir, 1)
            ]
    samples_df = replay(jobs.district_sample_60s, spark, feed.config()).read()
    assert_same_rows(
        samples_df.select("pane_index", "slot", "n_seen", "message_id"), expected
    )


def test_revision_is_emitted_as_signed_deltas(deliver):
    deliver(jobs.revised_counts, make_message(1, 0, 1, pdid=7, resolution="NONE"))
    job = deliver(
        jobs.revised_counts, make_message(2, 0, 2, pdid=7, pddistrict="SOUTH")
    )
    assert_same_rows(
        job.read().select("changed_at", "pddistrict", "incidents", "unresolved"),
        [(at(1), "NORTH", 1, 1), (at(2), "NORTH", -1, -1), (at(2), "SOUTH", 1, 0)],
    )


def test_revisions_apply_when_incidents_share_state_entries(spark, deliver, tmp_path):
    deliver(
        jobs.revised_counts,
        *(make_message(n, 0, 5, pdid=2**60 + n) for n in range(600)),
    )
    updates = [
        make_message(600 + n, 0, 6, pdid=2**60 + n, pddistrict=None) for n in range(200)
    ]
    stale_updates = [
        make_message(900 + n, 0, 4, pdid=2**60 + n, pddistrict="EAST")
        for n in range(150, 300)
    ]
    job = deliver(
        jobs.revised_counts, *updates, *updates, *stale_updates, state_partitions=3
    )
    totals_df = job.read().groupBy("pddistrict").sum("incidents")
    assert_same_rows(totals_df, [("NORTH", 400), (None, 200), ("EAST", 0)])
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint/query").count()
        <= 64
    )


@pytest.mark.parametrize(
    "make_job, entries, total, expected",
    [
        (jobs.revised_counts, 2, "sum(incidents)", 2),
        (
            jobs.running_sample,
            1,
            "array(max(n_seen), count(*), max(pdid))",
            [5, 4, 2**53 + 1],
        ),
        (jobs.frequent_addresses, 1, "array(total, frequent[0].estimate)", [5, 5]),
    ],
)
def test_global_aggregates_resume_from_state_store(
    spark, deliver, tmp_path, make_job, entries, total, expected
):
    messages = [
        make_message(n, 0, n, pdid=pdid, address="A")
        for n, pdid in enumerate([7, None, 2**53 + 1, 7])
    ]
    deliver(make_job, *messages[:3])
    job = deliver(make_job, *messages[2:])
    assert job.read().selectExpr(total).first()[0] == expected
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint/query").count()
        == entries
    )


def test_redelivered_stale_message_does_not_overwrite_revision(spark, deliver):
    existing_df = create_df(
        spark, [{"pdid": 7, "address": "A"}, {"pdid": 8}], schemas.INCIDENTS
    )

    def make_upsert_job(spark, config):
        return jobs.incident_upsert(spark, config, existing_df)

    stale_message = make_message(1, 0, 1, pdid=7, resolution="NONE")
    deliver(
        make_upsert_job,
        stale_message,
        make_message(2, 0, 5000, pdid=7, resolution="ARREST"),
    )
    current_df = deliver(
        make_upsert_job, stale_message, make_message(3, 0, 2, pdid=8)
    ).read()
    expected = [(7, None, "ARREST", 2), (8, None, None, 3)]
    assert_same_rows(
        current_df.select("pdid", "address", "resolution", "message_id"), expected
    )


def test_future_event_time_does_not_drop_valid_messages(deliver):
    deliver(
        jobs.distinct_incident_counts,
        make_message(1, 0, 1),
        make_message(2, 400 * DAY, 2),
    )
    deliver(jobs.distinct_incident_counts, make_message(3, 0, 3, pdid=1))
    counts_df = deliver(jobs.distinct_incident_counts, make_message(4, 0, 4)).read()
    assert_same_rows(
        counts_df.select("window_start", "count"), [(at(0), 2), (at(400 * DAY), 1)]
    )


@pytest.mark.parametrize(
    "make_job, column",
    [
        (jobs.distinct_incident_counts, "window_start"),
        (jobs.address_sessions, "first_time"),
        (jobs.feed_health, "hour_start"),
    ],
)
def test_messages_at_or_before_unix_epoch_are_not_dropped(deliver, make_job, column):
    timestamps = [datetime(1960, 5, 5), datetime(1970, 1, 1)]
    offsets = [(ts - at(0)).total_seconds() for ts in timestamps]
    job = deliver(
        make_job, *(make_message(n, t, t, address="A") for n, t in enumerate(offsets))
    )
    job.close()
    assert_same_rows(job.read().select(column), [(ts,) for ts in timestamps])


def test_state_is_evicted_when_windows_expire(spark, feed):
    feed.publish(
        *(make_message(n, 60 * n, 60 * n) for n in range(5)),
        make_message(5, 9 * DAY, 9 * DAY),
    )
    query = jobs.running_count_upsert(spark, feed.config()).start(availableNow=True)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [6, 1]


def test_late_message_merges_sessions_and_result_is_emitted_when_final(deliver):
    def deliver_and_collect(*events):
        messages = [
            make_message(event_time, event_time, publish_time, address="A")
            for event_time, publish_time in events
        ]
        return collect_rows(deliver(jobs.address_sessions, *messages).read())

    assert deliver_and_collect((0, 0), (1200, 1200)) == []
    assert deliver_and_collect((600, DAY + 600), (3 * DAY, 3 * DAY)) == [
        ("A", at(0), at(1200), 3)
    ]


def test_feed_health_is_reported_as_observed_metrics(spark, feed):
    feed.publish(
        make_message(1, 0, 1),
        make_message(2, 0, 13),
        make_heartbeat_message(14),
        make_message(3, 0, DAY + 13),
    )
    query = jobs.feed_health(spark, feed.config()).start(availableNow=True)
    query.awaitTermination()
    counters = query.recentProgress[0].observedMetrics[aggregates.FEED_HEALTH].asDict()
    assert counters == dict(
        received=4, bad_payload=1, bad_time=0, dropped=1, late=1, on_time=1
    )


def test_wall_clock_counts_and_corrections_are_emitted_while_source_is_idle(
    spark, feed
):
    late_messages = (make_message(n, 0, 70, pddistrict=None) for n in (2, 3))
    feed.publish(make_message(1, 0, 1), *late_messages, make_message(4, 119, 121))
    job = jobs.wall_clock_corrections(spark, feed.config(), wait_seconds=4)
    query = job.start(processingTime="1 second")
    try:
        deadline = time.monotonic() + 90
        while job.read().count() < 3 and query.isActive and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    panes_df = job.read().select("window_start", "pane_index", "count")
    assert_same_rows(panes_df, [(at(0), 0, 1), (at(0), 1, 2), (at(60), 0, 1)])
    (correction,) = job.read().filter("pane_index = 1").collect()
    assert (correction.pddistrict, correction.window_start, correction["count"]) == (
        None,
        at(0),
        2,
    )
    assert correction.emitted_at - correction.opened_at >= timedelta(seconds=4)


def test_wall_clock_windows_share_state_entries_and_close_independently(
    spark, feed, tmp_path
):
    on_time_messages = [make_message(n, 60 * n, 60 * n + 1) for n in range(300)]
    feed.publish(
        *on_time_messages,
        *(make_message(300 + n, 60 * (n // 2), 17_950) for n in range(200)),
    )
    job = jobs.wall_clock_corrections(spark, feed.config(), wait_seconds=DAY)
    job.start(once=True).awaitTermination()
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint/query").count()
        <= 3
    )
    # The watermark advances only after the batch, so only windows with late messages have closed.
    assert job.read().count() == 100
    job.close()
    on_time_panes = [(at(60 * n), 0, 1) for n in range(300)]
    corrections = [(at(60 * n), 1, 2) for n in range(100)]
    panes_df = job.read().select("window_start", "pane_index", "count")
    assert_same_rows(panes_df, on_time_panes + corrections)


def test_reads_json_lines_source(spark, feed, tmp_path):
    message = {**make_message(1, 0, 20), "publish_time": at(20).isoformat()}
    (tmp_path / "feed" / "0.json").write_text(json.dumps(message))
    job = jobs.district_counts_10s(spark, feed.config(source_format="json"))
    job.catch_up()
    assert collect_first_window_panes(job, "pddistrict") == [(1, "NORTH")]


def test_closest_pair_does_not_rematerialize_on_time_messages(deliver, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("blotter.streaming.panes.materialize", materialize_and_count)
    late_messages = (make_message(n, 1, 20) for n in range(50, 60))
    job = deliver(
        jobs.closest_pair_10s,
        *(make_message(n, 1, 2) for n in range(50)),
        *late_messages,
    )
    assert collect_first_window_panes(job, "first_id", "second_id") == [
        (0, 0, 1),
        (1, 50, 51),
    ]
    assert max(row_counts) == 10


def test_replays_share_sorted_feed_and_compressed_log(spark, feed, tmp_path):
    feed.publish(*(make_message(n, 10 * n, 10 * n) for n in range(6)))
    log = JsonLog(spark, f"{tmp_path}/log", compression="gzip")
    for name in "ab":
        job_paths = {
            folder: f"{tmp_path}/{name}/{folder}" for folder in ("target", "checkpoint")
        }
        config = feed.config(log_emitted=log, **job_paths)
        replay(jobs.district_counts_10s, spark, config, f"{tmp_path}/ordered")
        assert not (tmp_path / name / "checkpoint/feed").exists()
    assert len(list(tmp_path.glob("ordered/part-*"))) == 3
    assert {file.suffix for file in tmp_path.glob("log/part-*")} == {".gz"}
    assert [json.loads(line)["value"] for (line,) in log.read().collect()] == [1] * 12


@pytest.mark.parametrize(
    "make_job, reads", [(jobs.closest_pair_10s, 2), (jobs.message_archive, 1)]
)
def test_every_message_advances_watermark_without_extra_source_scan(
    spark, feed, make_job, reads
):
    feed.publish(
        make_heartbeat_message(1), {**make_message(2, 0, 50), "attributes": None}
    )
    query = make_job(spark, feed.config()).start(availableNow=True)
    query.awaitTermination()
    assert query.recentProgress[0].numInputRows == 2 * reads
    assert query.recentProgress[0].eventTime["max"].endswith("00:00:50.000Z")


def test_messages_are_evicted_from_state_when_watermark_passes_expiry(spark, feed):
    feed.publish(
        make_message(1, 0, 1),
        make_message(2, 9 * DAY, 2),
        make_heartbeat_message(2 * DAY),
    )
    query = jobs.proximity_alerts(spark, feed.config()).start(availableNow=True)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [2, 1]


def test_logged_batch_materializes_each_message_once_and_no_results(
    spark, deliver, stored, tmp_path
):
    log = JsonLog(spark, f"{tmp_path}/log")
    messages = [
        make_message(1, 1, 2, pddistrict=None),
        make_message(2, 1, 3),
        make_heartbeat_message(70),
    ]
    job = deliver(jobs.district_sample_60s, *messages, *messages, log_emitted=log)
    entries = [json.loads(line) for (line,) in log.read().collect()]
    logged_rows = [(entry.get("pddistrict"), entry["message_id"]) for entry in entries]
    assert_same_rows(logged_rows, [(None, 1), ("NORTH", 2)])
    assert_same_rows(job.read().select("pddistrict", "message_id"), logged_rows)
    assert job.quarantine.read().count() == 2
    assert sum(row_count for columns, row_count in stored if "reason" in columns) == 4
    assert not any("n_seen" in columns for columns, _ in stored)


@pytest.mark.parametrize("was_logged", [False, True])
def test_log_entries_are_exactly_once_after_logging_crash(
    spark, deliver, tmp_path, was_logged
):
    log = JsonLog(spark, f"{tmp_path}/log")

    def crash(df, batch_name):
        if was_logged:
            log(df, batch_name)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            jobs.message_archive,
            make_message(1, 0, 1),
            make_message(2, DAY, DAY),
            log_emitted=crash,
        )
    job = deliver(jobs.message_archive, make_message(1, 0, 1), log_emitted=log)
    dates = sorted(json.loads(line)["event_date"] for (line,) in log.read().collect())
    assert dates == ["2024-01-01", "2024-01-02"]
    assert_same_rows(job.read().select("message_id"), [(1,), (2,)])


def test_pair_panes_are_counted_once_and_only_required_counts_are_materialized(
    spark, deliver, stored, monkeypatch
):
    is_empty_calls = []
    dataframe_cls = type(spark.range(0))
    original_is_empty = dataframe_cls.isEmpty
    monkeypatch.setattr(
        dataframe_cls,
        "isEmpty",
        lambda df: is_empty_calls.append(df) or original_is_empty(df),
    )
    on_time_messages = (make_message(n, 5 * n, 5 * n) for n in range(40))
    late_messages = (make_message(n, 0, 300) for n in (40, 41))
    job = deliver(
        jobs.closest_pair_10s,
        *on_time_messages,
        *late_messages,
        make_heartbeat_message(2 * DAY),
    )
    pairs_df = job.read().select("first_id", "second_id")
    assert_same_rows(pairs_df, [(n, n + 1) for n in range(0, 42, 2)])
    assert [row_count for columns, row_count in stored if "last_pane" in columns] == [1]
    assert not is_empty_calls


def test_hot_window_with_null_district_preserves_panes_across_batches(
    deliver, tiny_tasks
):
    def make_duplicates(ids, publish_time):
        return [
            make_message(n, 1, publish_time, pddistrict=None, pdid=None) for n in ids
        ] * 2

    deliver(
        jobs.closest_pair_10s,
        *make_duplicates(range(90), 2),
        *make_duplicates(range(90, 97), 20),
    )
    job = deliver(jobs.closest_pair_10s, *make_duplicates(range(95, 101), 20))
    job.close()
    assert collect_first_window_panes(job, "first_id", "second_id") == [
        (0, 0, 1),
        (1, 90, 91),
        (2, None, None),
    ]
