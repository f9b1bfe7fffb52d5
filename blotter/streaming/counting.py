"""Windowed counts emitted as panes, with open windows tracked in Spark's state store.

Each emission for a key and window is a *pane*. Pane 0 holds the on-time messages and fires when
the watermark reaches the window's end. Late panes are numbered from 1 and fire when they are full,
when their delay elapses, or when the window expires. Empty panes are not emitted.

Messages are pre-aggregated before the shuffle, so a hot window sends only a few rows to its state.
Each state entry covers one key and a fixed range of windows, which bounds its size and avoids a
Python call per window. Only entries that receive a message or time out are read or written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import MICROS_PER_SECOND, from_micros, seconds, to_micros
from blotter.operators.lateness import LATE, ON_TIME, LatenessPolicy
from blotter.operators.skew import combine_batch_duplicates
from blotter.operators.windows import window_max_timestamp
from blotter.streaming.message_job import MicroBatch, StatefulOperator
from blotter.streaming.tallies import DelayTriggerState, CountTriggerState, TriggerState
from blotter.streaming.watermarks import (
    TIME_SHIFT_MICROS,
    END_OF_TIME_MICROS,
    StreamClock,
)

register_pickle_by_value(__name__)

_WINDOWS_PER_STATE_KEY = 2**16

# Closing panes are exploded in chunks of this size to spread a hot group's panes across tasks.
_PANES_PER_RUN = 10_000


def with_count_pane_columns(panes_df: DataFrame) -> DataFrame:
    """Derive the output columns for count tables from ``count``, ``pane_index`` and the window.

    ``value`` is the count as a double, ``watermark`` is the window's maximum timestamp, and
    ``late`` and ``pane_timing`` distinguish late updates from the on-time result.
    """
    return panes_df.withColumns(
        {
            "value": F.expr("double(count)"),
            "watermark": window_max_timestamp(),
            "late": F.expr("pane_index > 0"),
            "pane_timing": F.expr(f"if(pane_index > 0, '{LATE}', '{ON_TIME}')"),
        }
    )


def explode_closing_panes(
    counts_df: DataFrame, group_cols: Iterable[str], pane_size: int
) -> DataFrame:
    """Explode each row into one row per ``pane_index`` from ``first_pane`` to ``last_pane``.

    Each pane's ``count`` and cumulative ``total`` are derived from ``on_time`` and ``late``.
    """
    chunk_end = f"least(run + {_PANES_PER_RUN - 1}, last_pane)"
    cumulative_late = f"least(late, pane * {pane_size})"
    return (
        counts_df.where("first_pane <= last_pane")
        .selectExpr(
            "*", f"explode(sequence(first_pane, last_pane, {_PANES_PER_RUN})) AS run"
        )
        .repartition(*group_cols, "run")
        .selectExpr("*", f"explode(sequence(run, {chunk_end})) AS pane")
        .selectExpr(
            *counts_df.columns,
            "CAST(pane AS INT) AS pane_index",
            f"if(pane = 0, on_time, {cumulative_late} - (pane - 1) * {pane_size}) AS count",
            f"on_time + {cumulative_late} AS total",
        )
    )


@dataclass(frozen=True)
class CountPanes:
    """Counts per ``key``, firing a late pane for every ``pane_size`` late messages."""

    key: str
    pane_size: int

    def __post_init__(self):
        if self.pane_size < 1:
            raise ValueError(
                f"a pane must hold at least one message, not {self.pane_size}"
            )

    def tally(self, policy: LatenessPolicy) -> CountTriggerState:
        return CountTriggerState(
            policy.lateness_seconds * MICROS_PER_SECOND, self.pane_size
        )

    def __call__(self, batch: MicroBatch) -> DataFrame:
        counts_df = _filter_results_by_key(self.key, batch)
        return with_count_pane_columns(
            explode_closing_panes(counts_df, [self.key, "closes"], self.pane_size)
        )


@dataclass(frozen=True)
class DelayedCountPanes:
    """Counts per ``key``, firing each late pane ``gather_seconds`` after its first message.

    The delay is measured on the stream clock, so a replay produces the same panes as the live run.
    """

    key: str
    gather_seconds: int

    def tally(self, policy: LatenessPolicy) -> DelayTriggerState:
        durations = policy.lateness_seconds, self.gather_seconds
        return DelayTriggerState(
            *(duration * MICROS_PER_SECOND for duration in durations)
        )

    def __call__(self, batch: MicroBatch) -> DataFrame:
        panes_df = _filter_results_by_key(self.key, batch).withColumn(
            "pane_index", F.expr("int(pane)")
        )
        return with_count_pane_columns(panes_df)


def _filter_results_by_key(key: str, batch: MicroBatch) -> DataFrame:
    return batch.rows.where(F.col("field") == key).withColumnRenamed("key", key)


def build_count_operator(
    policy: LatenessPolicy, *steps: CountPanes | DelayedCountPanes
) -> StatefulOperator:
    """Build the stateful operator for ``steps``, which must share a type and have distinct keys."""
    triggers = {step.key: step.tally(policy) for step in steps}
    result_ddl = ", ".join(f"{name} long" for name in triggers[steps[0].key].RESULT)
    schema = f"field string, key string, {result_ddl}"

    def with_window_columns(results_df: DataFrame) -> DataFrame:
        end = policy.watermark(from_micros("closes"))
        start = end - seconds(policy.window_seconds)
        return results_df.withColumns({"window_start": start, "window_end": end})

    def update_group(state_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        return _update_state(triggers[state_key[0]], state_key, pdfs, state)

    def build_plan(messages_df: DataFrame, clock: StreamClock) -> DataFrame:
        arrivals_df = clock.govern(_aggregate_arrivals(messages_df, policy, triggers))
        grouped = arrivals_df.groupBy("field", "key", "stretch")
        timeout = GroupStateTimeout.EventTimeTimeout
        return with_window_columns(
            grouped.applyInPandasWithState(
                update_group, schema, "windows binary", "append", timeout
            )
        )

    def close_all_windows(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for field, key, state_bytes in pdf.itertuples(index=False):
                yield from _advance_state(
                    triggers[field], (field, key), state_bytes, [], END_OF_TIME_MICROS
                )[1]

    def flush_state(state_df: DataFrame) -> DataFrame:
        entries_df = state_df.select("key.field", "key.key", "value.groupState.windows")
        return with_window_columns(entries_df.mapInPandas(close_all_windows, schema))

    return StatefulOperator(build_plan, flush_state)


def _aggregate_arrivals(
    messages_df: DataFrame, policy: LatenessPolicy, triggers: Mapping
) -> DataFrame:
    """Count accepted messages by field, key, window and, where a trigger needs it, publish time."""
    has_delay_trigger = any(
        isinstance(trigger, DelayTriggerState) for trigger in triggers.values()
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in triggers)
    key_range_micros = (
        _WINDOWS_PER_STATE_KEY * policy.window_seconds * MICROS_PER_SECOND
    )
    time_columns = {
        "closes": to_micros("window_end") + policy.delay_seconds * MICROS_PER_SECOND,
        "sent": to_micros("publish_time"),
    }
    return combine_batch_duplicates(
        policy.admit(messages_df)
        .withColumns(time_columns)
        .selectExpr(
            f"stack({len(triggers)}, {stack_args}) AS (field, key)",
            f"closes DIV {key_range_micros} AS stretch",
            "closes",
            f"if(sent < closes, closes - 1, {'sent' if has_delay_trigger else 'closes'}) AS published",
        )
    )


def _update_state(
    trigger: TriggerState,
    state_key: tuple,
    pdfs: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    clock_micros = 1000 * state.getCurrentWatermarkMs() - TIME_SHIFT_MICROS
    state_bytes = state.get[0] if state.exists else b""
    pdfs = [] if state.hasTimedOut else pdfs
    state_bytes, results, next_timer_micros = _advance_state(
        trigger, state_key, state_bytes, pdfs, clock_micros
    )
    if state_bytes:
        state.update((state_bytes,))
        # A timeout fires only once the watermark, which is in milliseconds, is strictly past it.
        state.setTimeoutTimestamp((next_timer_micros + TIME_SHIFT_MICROS - 1) // 1000)
    else:
        state.remove()
    return iter(results)


def _advance_state(
    trigger: TriggerState,
    state_key: tuple,
    state_bytes: bytes,
    pdfs: Iterable[pd.DataFrame],
    clock_micros: int,
) -> tuple[bytes, list[pd.DataFrame], int]:
    """Advance a state entry and return its new state, any results, and its next timer timestamp."""
    arrivals = [np.zeros((0, 3), np.int64)]
    arrivals += [
        np.column_stack([pdf.closes, pdf.published, pdf.copies]) for pdf in pdfs
    ]
    old_state = np.frombuffer(state_bytes, np.int64).reshape(-1, len(trigger.STATE))
    new_state, results, timers = trigger.advance(
        old_state, np.vstack(arrivals), clock_micros
    )
    columns = {
        "field": state_key[0],
        "key": state_key[1],
        **dict(zip(trigger.RESULT, results.T)),
    }
    next_timer_micros = int(
        timers[timers > clock_micros].min(initial=END_OF_TIME_MICROS)
    )
    return (
        new_state.tobytes(),
        [pd.DataFrame(columns)] if len(results) else [],
        next_timer_micros,
    )
