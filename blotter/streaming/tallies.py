"""State transitions for windowed counts, driven by new arrivals and the clock. Runs on executors.

Times are in microseconds on the stream clock. A window is identified by its close time.
Each arrival is a row of (window close time, publish time, message count).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The updated state, the results to emit now, and the times at which more results are due.
AdvanceResult = tuple[np.ndarray, np.ndarray, np.ndarray]


def _drop_expired_arrivals(
    arrivals: np.ndarray, clock: int, lateness: int
) -> tuple[np.ndarray, ...]:
    """Return the window close times, arrival times and counts of arrivals within allowed lateness.

    Arrival times are clamped so that none is earlier than ``clock``.
    """
    close_times, publish_times, counts = arrivals[arrivals[:, 0] + lateness > clock].T
    return close_times, np.maximum(publish_times, clock), counts


def _begins(*keys: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(len(keys[0]), bool)
    is_group_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_group_start


@dataclass(frozen=True)
class CountTriggerState:
    """Fires a late pane every ``pane_size`` messages, and a final pane for any remainder."""

    lateness: int
    pane_size: int

    STATE = ("closes", "on_time", "late", "panes_closed")
    RESULT = ("closes", "on_time", "late", "first_pane", "last_pane")

    def advance(
        self, state: np.ndarray, arrivals: np.ndarray, clock: int
    ) -> AdvanceResult:
        close_times, arrival_times, counts = _drop_expired_arrivals(
            arrivals, clock, self.lateness
        )
        is_late = arrival_times >= close_times
        new_rows = np.column_stack(
            [close_times, counts * ~is_late, counts * is_late, 0 * counts]
        )
        rows = np.vstack([state, new_rows])
        rows = rows[np.argsort(rows[:, 0])]
        group_starts = np.flatnonzero(_begins(rows[:, 0]))
        close_times, (on_time, late, panes_closed) = (
            rows[group_starts, 0],
            np.add.reduceat(rows[:, 1:], group_starts).T,
        )

        expiry = close_times + self.lateness
        last_pane = (late + (expiry <= clock) * (self.pane_size - 1)) // self.pane_size
        first_pane = np.maximum(panes_closed, on_time == 0)
        last_pane = np.where(close_times <= clock, last_pane, -1)
        results = np.column_stack([close_times, on_time, late, first_pane, last_pane])[
            first_pane <= last_pane
        ]
        state = np.column_stack([close_times, on_time, late, last_pane + 1])[
            expiry > clock
        ]
        return (
            state,
            results,
            np.hstack([close_times, expiry[late % self.pane_size > 0], expiry[-1:]]),
        )


@dataclass(frozen=True)
class DelayTriggerState:
    """Fires each late pane ``gather`` microseconds after the late message that opened it."""

    lateness: int
    gather: int

    STATE = ("closes", "opened", "pane", "count", "emitted")
    RESULT = ("closes", "pane", "count")

    def advance(
        self, state: np.ndarray, arrivals: np.ndarray, clock: int
    ) -> AdvanceResult:
        close_times, arrival_times, counts = _drop_expired_arrivals(
            arrivals, clock, self.lateness
        )
        # Offsets are relative to the window's close time; -1 marks the on-time pane.
        open_offsets = np.maximum(arrival_times - close_times, -1)
        new_rows = np.column_stack(
            [close_times, open_offsets, open_offsets >= 0, counts, 0 * counts]
        )
        rows = np.vstack([state, new_rows])
        panes = self._gathered(rows[np.lexsort([rows[:, 1], rows[:, 0]])])

        close_times, open_offsets, pane_index, _, emitted = panes.T
        fire_times = close_times + np.where(
            pane_index > 0, np.minimum(open_offsets + self.gather, self.lateness), 0
        )
        results = panes[(fire_times <= clock) & (emitted == 0)][:, [0, 2, 3]]
        emitted[:] = fire_times <= clock
        # Retain each window's last late pane, since the next pane's index is derived from it.
        is_retained = (fire_times > clock) | (
            np.roll(_begins(close_times), -1) & (pane_index > 0)
        )
        expiry = close_times + self.lateness
        return (
            panes[is_retained & (expiry > clock)],
            results,
            np.hstack([fire_times, expiry[-1:]]),
        )

    def _gathered(self, rows: np.ndarray) -> np.ndarray:
        """Merge sorted rows into panes, searching for pane boundaries in all windows at once."""
        is_run_start = _begins(rows[:, 0], rows[:, 1] >= 0)
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        search_keys = run_ids * (self.lateness + self.gather + 1) + rows[:, 1]
        is_pane_start = np.append(is_run_start, True)
        cursors = run_starts
        while len(cursors):
            cursors = np.searchsorted(search_keys, search_keys[cursors] + self.gather)
            cursors = cursors[~is_pane_start[cursors]]
            is_pane_start[cursors] = True
        pane_starts = np.flatnonzero(is_pane_start[:-1])
        pane_ids = np.cumsum(is_pane_start)
        panes = rows[pane_starts]
        pane_run_starts = run_starts[run_ids[pane_starts]]
        panes[:, 2] = (
            rows[pane_run_starts, 2] + pane_ids[pane_starts] - pane_ids[pane_run_starts]
        )
        panes[:, 3] = np.add.reduceat(rows[:, 3], pane_starts)
        return panes


TriggerState = CountTriggerState | DelayTriggerState
