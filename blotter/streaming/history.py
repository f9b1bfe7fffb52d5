"""History table that retains rows for lookups by later micro-batches."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.times import HOUR, MICROS_PER_SECOND, period_index
from blotter.operators.skew import MAX_IN_LIST_SIZE, isin_integers
from blotter.sources.sinks import AppendTable
from blotter.storage import SharedPath, empty_dataframe
from blotter.streaming.message_job import MicroBatch

_PERIOD_SECONDS = 3 * HOUR
_PERIOD_MICROS = _PERIOD_SECONDS * MICROS_PER_SECOND


class HistoryTable:
    """A plain Parquet table to which each batch appends only its own rows.

    Every row has a ``slot_micros``: its window end, or any other event-time bucket boundary.
    Each partition holds a few hours of slots and files are sorted by slot, so reads are pruned to
    roughly the requested slots. Rows expire once the clock is ``retention_seconds`` past their slot.
    """

    def __init__(self, spark: SparkSession, path: str, retention_seconds: int):
        self._folder = SharedPath(spark, path)
        self._keep_micros = retention_seconds * MICROS_PER_SECOND
        self._written_here: dict[int, list[SharedPath]] = defaultdict(list)
        self._found_periods = set(self._folder.names())

    def before(
        self,
        batch: MicroBatch,
        template_df: DataFrame,
        slots_df: DataFrame,
        *slot_ranges: tuple[int, int],
    ) -> DataFrame:
        """Read unexpired rows of earlier batches for the given slots, with ``template_df``'s schema.

        The slots are the ``slot_micros`` values in ``slots_df``, plus any within the
        ``(start, end]`` intervals in ``slot_ranges``. Rows from other slots may also be returned.
        """
        if not self._folder.names():
            return empty_dataframe(template_df.sparkSession, template_df.schema)
        slot = F.col("slot_micros")
        period = F.col("period")

        def in_slot_range(start: int, end: int) -> Column:
            partition_filter = period.between(
                start // _PERIOD_MICROS, end // _PERIOD_MICROS
            )
            return partition_filter & (slot > start) & (slot <= end)

        is_requested = self._around(slots_df) if batch.size else F.lit(False)
        for slot_range in slot_ranges:
            is_requested |= in_slot_range(*slot_range)
        schema = (
            StructType([*template_df.schema]).add("batch", "long").add("period", "long")
        )
        history_df = template_df.sparkSession.read.schema(schema).parquet(
            self._folder.path
        )
        is_unexpired = in_slot_range(batch.start_micros - self._keep_micros, 2**63 - 1)
        return history_df.filter(
            is_requested & is_unexpired & (F.col("batch") < batch.number)
        ).select(template_df.columns)

    def outlasts(self, batch: MicroBatch, slot_micros: Column) -> Column:
        """Return whether a slot is still within the retention period at the end of the batch."""
        return slot_micros > batch.end_micros - self._keep_micros

    def add(self, batch: MicroBatch, df: DataFrame) -> None:
        """Append rows still unexpired after the batch, and delete expired files from this run."""
        retained_df = df.filter(self.outlasts(batch, F.col("slot_micros")))
        with_period_df = self._placed(
            retained_df.withColumn("batch", F.lit(batch.number).cast("long"))
        )
        table = AppendTable(
            self._folder.spark, self._folder.path, with_period_df.schema, ["period"]
        )
        sorted_df = with_period_df.hint("rebalance", "period").sortWithinPartitions(
            "period", "slot_micros"
        )
        for file in table.add_files(sorted_df, str(batch.number)):
            self._written_here[int(file.parent.path.rpartition("=")[2])].append(file)
        cutoff_period = (batch.start_micros - self._keep_micros) // _PERIOD_MICROS
        for period in [p for p in self._written_here if p < cutoff_period]:
            for file in self._written_here.pop(period):
                file.remove()
            partition_name = f"period={period}"
            if partition_name not in self._found_periods:
                (self._folder / partition_name).remove()

    def _around(self, slots_df: DataFrame) -> Column:
        """Build a partition filter for the slots, plus an exact slot filter if there are few."""
        stored_periods = [int(name.partition("=")[2]) for name in self._folder.names()]
        requested_df = (
            self._placed(slots_df)
            .filter(isin_integers("period", stored_periods))
            .select("slot_micros")
        )
        slots = [slot for (slot,) in requested_df.distinct().collect()]
        partition_filter = isin_integers(
            "period", sorted({slot // _PERIOD_MICROS for slot in slots})
        )
        if len(slots) > MAX_IN_LIST_SIZE:
            return partition_filter
        return partition_filter & isin_integers("slot_micros", slots)

    @staticmethod
    def _placed(df: DataFrame) -> DataFrame:
        return df.withColumn("period", period_index("slot_micros", _PERIOD_SECONDS))
