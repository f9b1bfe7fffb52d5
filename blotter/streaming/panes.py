"""Panes whose results depend on message contents: samples, pairs and user-defined aggregates.

Panes close as in :mod:`blotter.streaming.counting`. Here a batch's late messages are assigned to
panes by distributed ranking, so a hot window is never processed by a single task. State needed by
later batches is appended to a :class:`HistoryTable`, from which each batch reads only the windows
that it updates, closes or expires.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter import settings
from blotter.functions.columns import group_key
from blotter.functions.hashing import DEFAULT_SEED, priority
from blotter.functions.times import MICROS_PER_SECOND, to_micros
from blotter.operators.lateness import LATE, LatenessPolicy, with_pane_index
from blotter.operators.ordering import top_per_group
from blotter.operators.spatial.closest_pair import closest_pair, with_pair_records
from blotter.operators.windows import WINDOW, MergeableAggregate
from blotter.storage import materialize, empty_dataframe
from blotter.streaming.counting import explode_closing_panes
from blotter.streaming.history import HistoryTable
from blotter.streaming.message_job import MicroBatch

# Groups with more messages than this are prefiltered before they are ranked for sampling.
_PREFILTER_THRESHOLD = 500

_HAS_CLOSING_PANE = "first_pane <= last_pane"


@dataclass(frozen=True)
class _BasePanes(ABC):
    """Base class for pane steps.

    A late pane closes at ``pane_size`` messages, and the final pane holds any remainder.

    The history table has two row types, both with key, window and ``pane_index``: the *partials*
    (intermediate rows) that a subclass derives from messages, and counts in the ``messages`` column.
    """

    key: str
    policy: LatenessPolicy
    pane_size: int
    history: HistoryTable

    def __post_init__(self):
        if self.pane_size < 1:
            raise ValueError(
                f"a pane must hold at least one message, not {self.pane_size}"
            )

    def _parts(self, messages: DataFrame) -> DataFrame:
        """Build partials from messages that have window and ``pane_index`` columns."""
        return messages

    @abstractmethod
    def _lasting(self, partials: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the partials of this batch that must be retained for later batches."""

    @abstractmethod
    def _results(
        self,
        partials: DataFrame,
        group_counts: DataFrame,
        largest: int,
        batch: MicroBatch,
    ) -> DataFrame:
        """Compute the closing panes from all partials so far; both inputs have a ``group`` column."""

    @property
    def _is_needed(self) -> Column:
        """Predicate on the group counts that selects the groups needed to compute results."""
        return F.expr(_HAS_CLOSING_PANE)

    @property
    def _group(self) -> list[str]:
        return [self.key, *WINDOW]

    def __call__(self, batch: MicroBatch) -> DataFrame | None:
        messages = self.policy.admit(batch.rows, self.policy.watermark(batch.arrival))
        # Counting needs no ranks, so treat all late messages as pane 1 rather than wait for ranking.
        unranked = messages.selectExpr(
            "* EXCEPT (timing)", f"int(timing = '{LATE}') AS pane_index"
        )
        partials = self._parts(unranked)
        counts = unranked.groupBy(*self._group, "pane_index").agg(
            F.count("*").alias("messages")
        )
        history_rows = self._earlier(
            batch, messages, _build_history_rows(partials, counts)
        )
        previous_counts = history_rows.filter("messages IS NOT NULL").withColumn(
            "is_earlier", F.lit(True)
        )
        all_counts = previous_counts.unionByName(counts, allowMissingColumns=True)
        counts_future = batch.aside(self._tally, all_counts, batch)
        all_partials = history_rows.filter("messages IS NULL").select(partials.columns)
        if batch.size:
            late = messages.filter(f"timing = '{LATE}'")
            ranked = self._in_panes(late, previous_counts, batch).select(
                unranked.columns
            )
            partials = self._parts(
                unranked.filter("pane_index = 0").union(materialize(ranked))
            )
            all_partials = all_partials.union(partials)
        group_counts, largest = counts_future.result()
        if batch.size:
            batch.aside(self._remember, partials, group_counts, batch)
        if largest is None:
            return None
        closing_groups = group_counts.filter(self._is_needed)
        return self._results(
            all_partials.select("*", group_key(self._group)),
            closing_groups,
            largest,
            batch,
        )

    def _remember(
        self, partials: DataFrame, group_counts: DataFrame, batch: MicroBatch
    ) -> None:
        deltas_expr = "stack(2, 0, on_time - on_time_before, 1, late - late_before)"
        deltas = group_counts.selectExpr(
            "group.*", f"{deltas_expr} AS (pane_index, messages)"
        )
        counts = deltas.filter("messages > 0")
        self.history.add(
            batch, _build_history_rows(self._lasting(partials, batch), counts)
        )

    def _earlier(
        self, batch: MicroBatch, messages: DataFrame, template: DataFrame
    ) -> DataFrame:
        """Read the history of windows that receive a message, close or expire in this batch."""
        if not batch.number:
            return empty_dataframe(template.sparkSession, template.schema)
        delay_micros = self.policy.delay_seconds * MICROS_PER_SECOND
        lags = (
            delay_micros,
            delay_micros + self.policy.lateness_seconds * MICROS_PER_SECOND,
        )
        due_ranges = (
            (batch.start_micros - lag, batch.end_micros - lag) for lag in lags
        )
        updated_slots = messages.select(to_micros("window_end").alias("slot_micros"))
        return self.history.before(batch, template, updated_slots, *due_ranges)

    def _in_panes(
        self, messages: DataFrame, counts: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        group_col = group_key(self._group)
        late_counts = (
            counts.filter("pane_index > 0")
            .groupBy(group_col)
            .agg(F.sum("messages").alias("before"))
        )
        # Skip skew detection when the whole batch fits in a single task.
        is_small = batch.size <= settings.get_rows_per_task(messages.sparkSession)
        joined = messages.select("*", group_col).join(
            late_counts if is_small else materialize(late_counts), "group", "left"
        )
        split_hot_groups = False if is_small else None
        return with_pane_index(
            joined, self.pane_size, "coalesce(before, 0)", split_hot_groups
        )

    def _tally(
        self, counts: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, int | None]:
        """Return the group counts needed for results or history, and the largest closing group's size.

        Each group closes panes ``first_pane`` to ``last_pane`` in this batch; the range may be empty.
        """
        group_counts = counts.groupBy(group_key(self._group)).agg(
            F.expr("sum(if(pane_index = 0, messages, 0)) AS on_time"),
            F.expr("sum(if(pane_index > 0, messages, 0)) AS late"),
            F.expr(
                "sum(if(pane_index = 0 AND is_earlier, messages, 0)) AS on_time_before"
            ),
            F.expr(
                "sum(if(pane_index > 0 AND is_earlier, messages, 0)) AS late_before"
            ),
        )
        next_pane = self._last_closed(batch.start, "late_before") + 1
        pane_bounds = {
            "first_pane": F.greatest(next_pane, F.expr("if(on_time > 0, 0, 1)")),
            "last_pane": self._last_closed(batch.end, "late"),
        }
        observation = Observation()
        largest = F.expr(
            f"max(if({_HAS_CLOSING_PANE}, on_time + late, NULL)) AS largest"
        )
        observed = group_counts.withColumns(pane_bounds).observe(observation, largest)
        has_new_messages = F.expr("on_time + late > on_time_before + late_before")
        is_retained = self.history.outlasts(batch, to_micros("group.window_end"))
        materialized = materialize(
            observed.filter(self._is_needed | (has_new_messages & is_retained))
        )
        return materialized, observation.get["largest"]

    def _last_closed(self, clock: Column, late_count_col: str) -> Column:
        watermark = self.policy.watermark(clock)
        pane_size = self.pane_size
        return (
            F.when(watermark < F.col("group.window_end"), -1)
            .when(
                watermark < self.policy.expiry("group.window_end"),
                F.expr(f"{late_count_col} div {pane_size}"),
            )
            .otherwise(F.expr(f"({late_count_col} + {pane_size - 1}) div {pane_size}"))
        )


def _build_history_rows(partials: DataFrame, counts: DataFrame) -> DataFrame:
    rows = partials.unionByName(counts, allowMissingColumns=True)
    return rows.withColumn("slot_micros", to_micros("window_end"))


def _filter_closing_panes(rows: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Return the rows of panes that close in this batch, without the ``group`` column."""
    in_range = rows.join(group_counts, "group").filter(
        "pane_index BETWEEN first_pane AND last_pane"
    )
    return in_range.select(rows.drop("group").columns)


@dataclass(frozen=True)
class SamplePanes(_BasePanes):
    """Emits a uniform sample of ``k`` of a window's messages so far with each pane.

    The output has one full message per ``slot``, plus ``n_seen``. Each batch retains at most ``k``
    messages per window.
    """

    k: int
    seed: int = DEFAULT_SEED

    def _parts(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("priority", priority("message_id", self.seed))

    def _lasting(self, partials: DataFrame, batch: MicroBatch) -> DataFrame:
        unexpired = partials.filter(
            self.policy.expiry() > self.policy.watermark(batch.end)
        )
        return top_per_group(unexpired, self._group, ["priority"], self.k).drop("rank")

    def _results(
        self,
        partials: DataFrame,
        group_counts: DataFrame,
        largest: int,
        batch: MicroBatch,
    ) -> DataFrame:
        """For each closing pane, return the top ``k`` messages by priority up to and including it."""
        if largest > _PREFILTER_THRESHOLD:
            large_groups = group_counts.filter(
                f"on_time + late > {_PREFILTER_THRESHOLD}"
            )
            partials = self._thinned(partials, large_groups.select("group"))
        message_cols = partials.drop(
            "group", *self._group, "priority", "pane_index"
        ).columns
        entries = F.collect_list(F.struct("priority", "pane_index", *message_cols))
        # A closed window missing from group_counts has only a few retained and new late messages.
        candidates = partials.filter(
            F.col("window_end") <= self.policy.watermark(batch.end)
        )
        ranked = candidates.groupBy("group").agg(F.sort_array(entries).alias("ranked"))
        sample_expr = (
            f"slice(filter(ranked, each -> each.pane_index <= pane_index), 1, {self.k})"
        )
        return (
            explode_closing_panes(
                group_counts.join(ranked, "group"), ["group"], self.pane_size
            )
            .selectExpr(
                "group",
                "pane_index",
                "total",
                f"posexplode({sample_expr}) AS (at, pick)",
            )
            .selectExpr(
                "group.*",
                "pane_index",
                "at + 1 AS slot",
                "total AS n_seen",
                *(f"pick.{name}" for name in message_cols),
            )
        )

    def _thinned(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        """Prefilter the given groups, dropping messages already outranked by ``k`` others on arrival.

        Panes are grouped into buckets (``era``) that double in size, and each message is compared
        with the top ``k`` of the earlier buckets. About ``k`` messages per bucket remain, regardless
        of group size.
        """
        bucket = F.expr("if(pane_index = 0, 0, floor(log2(pane_index)) + 1) AS era")
        bucketed = candidates.select("*", bucket)
        top_k_per_bucket = materialize(
            top_per_group(
                bucketed.join(groups, "group"), ["group", "era"], ["priority"], self.k
            )
            .groupBy("group")
            .agg(F.collect_list(F.struct("era", "priority")).alias("leaders"))
        )
        higher_ranked_expr = "filter(leaders, each -> each.era < greatest(era, 1) AND each.priority < priority)"
        return (
            bucketed.join(top_k_per_bucket, "group", "left")
            .filter(f"leaders IS NULL OR size({higher_ranked_expr}) < {self.k}")
            .select(candidates.columns)
        )


@dataclass(frozen=True)
class BufferedPanes(_BasePanes):
    """Buffers messages for an aggregate that needs a whole pane at once, such as a spatial search.

    ``aggregate`` receives the messages of all closing panes and the columns that identify a pane.
    If ``takes_largest`` is set, it also receives ``largest``, an upper bound on messages per pane.
    """

    aggregate: Callable[..., DataFrame]
    takes_largest: bool = field(default=False, kw_only=True)

    @property
    def _is_needed(self) -> Column:
        return F.expr(f"{_HAS_CLOSING_PANE} AND last_pane > 0")

    def _lasting(self, partials: DataFrame, batch: MicroBatch) -> DataFrame:
        is_open = F.col("window_end") > self.policy.watermark(batch.end)
        return partials.filter(is_open | (F.col("pane_index") > 0))

    def _results(
        self,
        partials: DataFrame,
        group_counts: DataFrame,
        largest: int,
        batch: MicroBatch,
    ) -> DataFrame:
        # On-time panes close on the watermark alone, so only late messages are joined to the counts.
        start, end = (
            self.policy.watermark(clock) for clock in (batch.start, batch.end)
        )
        closes_in_batch = (start < F.col("window_end")) & (F.col("window_end") <= end)
        on_time = (
            partials.filter("pane_index = 0").filter(closes_in_batch).drop("group")
        )
        late = materialize(
            _filter_closing_panes(partials.filter("pane_index > 0"), group_counts)
        )
        size_kwargs = {"largest": largest} if self.takes_largest else {}
        return self.aggregate(
            on_time.union(late), [*self._group, "pane_index"], **size_kwargs
        )


def closest_messages(
    messages: DataFrame, pane: list[str], largest: int | None = None
) -> DataFrame:
    """Return each pane's closest pair by ``point``, with IDs, ``min_distance`` and full records."""
    pairs = closest_pair(messages, pane, "message_id", largest=largest)
    record_cols = messages.drop("point", *WINDOW, "pane_index").columns
    records = with_pair_records(pairs, messages, record_cols, "message_id")
    return records.withColumnRenamed("km", "min_distance")


@dataclass(frozen=True)
class SummaryPanes(_BasePanes):
    """Computes a user-defined mergeable aggregate per pane, retaining only partial aggregates.

    ``row_function`` is applied first to the messages with their window and event time, and must
    preserve the key, window and ``pane_index`` columns. If ``accumulating`` is set, each pane also
    includes all earlier panes.
    """

    aggregate: MergeableAggregate
    row_function: Callable[[DataFrame], DataFrame]
    accumulating: bool

    def _parts(self, messages: DataFrame) -> DataFrame:
        return self.aggregate.summaries(
            self.row_function(messages), [*self._group, "pane_index"]
        )

    def _lasting(self, partials: DataFrame, batch: MicroBatch) -> DataFrame:
        return partials

    def _results(
        self,
        partials: DataFrame,
        group_counts: DataFrame,
        largest: int,
        batch: MicroBatch,
    ) -> DataFrame:
        pane_cols = [*self._group, "pane_index"]
        if self.accumulating:
            matched_partials = partials.join(group_counts, "group", "semi").drop(
                "group"
            )
            running_totals = self.aggregate.running(
                matched_partials, self._group, "pane_index"
            )
            closing_panes = _filter_closing_panes(
                running_totals.select("*", group_key(self._group)), group_counts
            )
        else:
            closing_panes = self.aggregate.merged(
                _filter_closing_panes(partials, group_counts), pane_cols
            )
        return closing_panes.select(*pane_cols, *self.aggregate.finish)
