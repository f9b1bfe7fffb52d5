"""Windowed counts whose panes fire on processing-time timers, even when the feed is idle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import from_micros, to_utc_ntz, seconds, to_millis
from blotter.operators.lateness import LatenessPolicy
from blotter.operators.skew import combine_batch_duplicates
from blotter.sources.messages import MessageDecoder
from blotter.streaming.watermarks import TIME_SHIFT_MICROS, StreamClock

register_pickle_by_value(__name__)

# Per-window state. ``closes`` is on the stream clock; the other timestamps are processing time.
# Timestamps are in milliseconds, and all fields are stored as big-endian 64-bit integers.
_STATE_FIELDS = (
    "closes",
    "on_time",
    "first_seen",
    "closes_at",
    "late",
    "opened",
    "corrections",
)
_STATE_DTYPE = ">i8"
_PANE_COLUMN_TYPES = {
    "key": "string",
    "closes": "long",
    "pane_index": "int",
    "count": "long",
    "opened": "long",
}

# Spark calls Python once per state entry, so this many consecutive windows of a key share an entry.
_WINDOWS_PER_STATE_KEY = 256


def timed_counts(
    feed: DataFrame,
    key: str,
    policy: LatenessPolicy,
    wait_seconds: float,
    time_attribute: str = "timestamp",
) -> DataFrame:
    """Emit each window's on-time ``count`` as pane 0, and late messages as numbered corrections.

    Pane 0 fires when the watermark passes the window's end or, on an idle feed, when it would have.
    A correction fires ``wait_seconds`` after its first message. ``opened_at`` and ``emitted_at``
    are the processing times at which a pane opened and fired. Deadlines are tracked separately for
    each key and window.
    """
    clock = StreamClock(feed)
    admitted = policy.admit(MessageDecoder([key], time_attribute).decode(clock.feed))
    publish_ms = to_millis("publish_time")
    arrivals = admitted.select(
        F.col(key).alias("key"),
        (to_millis("window_end") + 1000 * policy.delay_seconds).alias("closes"),
        (publish_ms - F.pmod(publish_ms, 1000)).alias("sent"),
    ).withColumn("sent", F.least("sent", "closes"))
    window_bucket = F.expr(
        f"closes div {1000 * policy.window_seconds * _WINDOWS_PER_STATE_KEY}"
    )
    windows = clock.govern(
        combine_batch_duplicates(arrivals).withColumn("stretch", window_bucket)
    )
    fired_panes = windows.groupBy("key", "stretch").applyInPandasWithState(
        partial(
            _update_state,
            wait=round(1000 * wait_seconds),
            lateness=1000 * policy.lateness_seconds,
        ),
        ", ".join(f"{name} {dtype}" for name, dtype in _PANE_COLUMN_TYPES.items()),
        "windows binary",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return _format_panes(fired_panes, key, policy)


def pending_counts(state: DataFrame, key: str, policy: LatenessPolicy) -> DataFrame:
    """Return the panes still buffered in the state of :func:`timed_counts`, as if fired now."""
    stack_expr = "stack(2, 0, on_time, first_seen, int(corrections + 1), late, opened)"
    record_size = 8 * len(_STATE_FIELDS)
    split_expr = f"transform(sequence(1, length(windows), {record_size}), at -> substr(windows, at, {record_size}))"
    field_exprs = (
        f"bigint(conv(hex(substr(window, {8 * index + 1}, 8)), 16, -10)) AS {name}"
        for index, name in enumerate(_STATE_FIELDS)
    )
    entries = state.select("key.key", "value.groupState.windows")
    windows = entries.selectExpr("key", f"explode({split_expr}) AS window").selectExpr(
        "key", *field_exprs
    )
    panes = windows.selectExpr(
        "key", "closes", f"{stack_expr} AS (pane_index, count, opened)"
    )
    return _format_panes(panes.where("count > 0"), key, policy)


def _update_state(
    group: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
    wait: int,
    lateness: int,
) -> Iterator[pd.DataFrame]:
    """Update the windows in one state entry and set its timeout to the earliest deadline."""
    now = state.getCurrentProcessingTimeMs()
    stream_time = state.getCurrentWatermarkMs() - TIME_SHIFT_MICROS // 1000
    arrivals = [np.zeros((3, 0), np.int64)]
    for frame in () if state.hasTimedOut else frames:
        arrivals.append(
            np.array([frame[name] for name in ("closes", "sent", "copies")], np.int64)
        )
    arrival_closes, publish_times, counts = np.hstack(arrivals)
    stored = np.frombuffer(state.get[0] if state.exists else b"", _STATE_DTYPE).reshape(
        -1, len(_STATE_FIELDS)
    )
    windows = _merge_window_state(stored, arrival_closes, now)
    closes, on_time, first_seen, closes_at, late, opened, corrections = windows
    np.minimum(closes_at, now + closes - stream_time, out=closes_at)

    is_due = (late > 0) & (opened + wait <= now)
    corrections += is_due
    panes = np.array([closes, corrections, late, opened])[:, is_due]
    late[is_due] = 0

    window_idx = np.searchsorted(closes, arrival_closes)
    is_on_time = (publish_times < arrival_closes) & (closes_at[window_idx] > now)
    opened[late == 0] = now
    np.add.at(on_time, window_idx, counts * is_on_time)
    np.add.at(
        late,
        window_idx,
        counts * (~is_on_time & (stream_time < arrival_closes + lateness)),
    )
    np.minimum.at(closes_at, window_idx, now + arrival_closes - publish_times)

    is_due = (on_time > 0) & (closes_at <= now)
    panes = np.hstack(
        [panes, np.array([closes, 0 * closes, on_time, first_seen])[:, is_due]]
    )
    on_time[is_due] = 0

    is_retained = (on_time > 0) | (late > 0) | (stream_time < closes + lateness)
    if is_retained.any():
        # Advancing the watermark does not fire timers, so open windows poll it every ``wait`` ms.
        deadlines = np.append(
            (opened + wait)[late > 0], np.minimum(closes_at, now + wait)[on_time > 0]
        )
        state.update((windows.T[is_retained].astype(_STATE_DTYPE).tobytes(),))
        timeout_ms = (
            deadlines.min() - now
            if len(deadlines)
            else closes[-1] + lateness - stream_time
        )
        state.setTimeoutDuration(max(1, int(timeout_ms)))
    else:
        state.remove()
    if panes.size:
        yield pd.DataFrame(dict(zip(_PANE_COLUMN_TYPES, [group[0], *panes])))


def _merge_window_state(
    stored: np.ndarray, arrival_closes: np.ndarray, now: int
) -> np.ndarray:
    """Merge stored and new windows into an array with one row per field, ordered by ``closes``."""
    closes = np.union1d(stored[:, 0], arrival_closes)
    defaults = {
        "closes": closes,
        "first_seen": now,
        "closes_at": np.iinfo(np.int64).max,
    }
    windows = np.array(
        [
            np.full(len(closes), defaults.get(name, 0), np.int64)
            for name in _STATE_FIELDS
        ]
    )
    windows[:, np.searchsorted(closes, stored[:, 0])] = stored.T
    return windows


def _format_panes(panes: DataFrame, key: str, policy: LatenessPolicy) -> DataFrame:
    window_end = policy.watermark(from_micros(F.col("closes") * 1000))
    return panes.select(
        F.col("key").alias(key),
        (window_end - seconds(policy.window_seconds)).alias("window_start"),
        window_end.alias("window_end"),
        "pane_index",
        "count",
        from_micros(F.col("opened") * 1000).alias("opened_at"),
        to_utc_ntz(F.current_timestamp()).alias("emitted_at"),
    )
