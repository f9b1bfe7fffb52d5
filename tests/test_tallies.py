"""Test that window triggers emit each pane exactly once and never early, regardless of batching."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.streaming.tallies import DelayTriggerState, CountTriggerState

ALLOWED_LATENESS = 40
ARRIVALS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 90), st.sampled_from([10, 20, 30]), st.booleans())
)


def run(trigger, arrivals: list[tuple]) -> list[tuple]:
    """Process arrivals in micro-batches, firing a timeout only when the trigger has one due."""
    state, watermark, batch, results = (
        np.zeros((0, len(trigger.STATE)), np.int64),
        -1,
        [],
        [],
    )
    for publish_time, close_time, ends_batch in [*sorted(arrivals), (1000, 10, True)]:
        batch.append((close_time, publish_time, 1))
        if ends_batch:
            accepted = [row for row in batch if row[1] < row[0] + ALLOWED_LATENESS]
            state, emitted, timeouts = trigger.advance(
                state, np.array(accepted, int).reshape(-1, 3), watermark
            )
            results += emitted.tolist()
            if ((watermark < timeouts) & (timeouts <= publish_time)).any():
                state, emitted, _ = trigger.advance(
                    state, np.zeros((0, 3), int), publish_time
                )
                results += emitted.tolist()
            assert all(result[0] <= publish_time for result in results)
            watermark, batch = publish_time, []
    assert not len(state)
    return results


def brute_force_pane_counts(arrivals: list[tuple], is_pane_complete) -> list[tuple]:
    counts, late_panes = Counter(), {}
    for publish_time, close_time, _ in sorted(arrivals):
        if publish_time < close_time:
            counts[close_time, 0] += 1
        elif publish_time < close_time + ALLOWED_LATENESS:
            pane_index, opened_at = late_panes.get(close_time, (0, None))
            if not pane_index or is_pane_complete(
                counts[close_time, pane_index], publish_time - opened_at
            ):
                late_panes[close_time] = pane_index, opened_at = (
                    pane_index + 1,
                    publish_time,
                )
            counts[close_time, pane_index] += 1
    return sorted((*pane_key, count) for pane_key, count in counts.items())


@settings(deadline=None, max_examples=300)
@given(ARRIVALS_STRATEGY, st.integers(1, 3))
def test_count_trigger_matches_brute_force(arrivals, pane_size):
    panes = [
        (
            close_time,
            pane_index,
            (
                min(late_count, pane_index * pane_size) - (pane_index - 1) * pane_size
                if pane_index
                else on_time_count
            ),
        )
        for close_time, on_time_count, late_count, first_pane, last_pane in run(
            CountTriggerState(ALLOWED_LATENESS, pane_size), arrivals
        )
        for pane_index in range(first_pane, last_pane + 1)
    ]
    assert sorted(panes) == brute_force_pane_counts(
        arrivals, lambda count, _: count == pane_size
    )


@settings(deadline=None, max_examples=300)
@given(ARRIVALS_STRATEGY, st.integers(1, 50))
def test_delay_trigger_matches_brute_force(arrivals, delay):
    panes = sorted(
        map(tuple, run(DelayTriggerState(ALLOWED_LATENESS, delay), arrivals))
    )
    assert panes == brute_force_pane_counts(
        arrivals, lambda _, elapsed: elapsed >= delay
    )
