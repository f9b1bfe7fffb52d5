"""Streaming jobs built on Spark's native stateful operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.storage import scratch_scope
from blotter.streaming.job import JobConfig, StreamJob, Table

# Batch ID for the final flush when a job closes. Spark's own batch IDs start at 0.
_CLOSING = -1


class StatefulJob(StreamJob):
    """Runs a streaming plan over the feed and writes the results to a table.

    Args:
        plan: Transforms the message stream into the result stream.
        output_mode: ``update`` for a keyed table, ``append`` for an append-only one.
        leftovers: For a plan that buffers results in state: converts the rows of its last stateful
            operator, as read from Spark's ``statestore`` source, into results to flush on close.
        emits_on_watermark: Whether advancing the watermark can emit results, in which case
            catching up ends with an extra no-data batch.
        query_settings: Session settings that apply to this query only.
        timer_seconds: Duration of the plan's processing-time timers, if any. :meth:`finish` waits
            for them to fire.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        plan: Callable[[DataFrame], DataFrame],
        table: Table,
        output_mode: str = "update",
        leftovers: Callable[[DataFrame], DataFrame] | None = None,
        emits_on_watermark: bool = False,
        query_settings: Mapping[str, str] | None = None,
        timer_seconds: float | None = None,
    ):
        if config.quarantine or config.log_decoded:
            raise ValueError(
                "this job sees only its results: it has no quarantine or input log"
            )
        super().__init__(spark, config, query_settings or {})
        self.table = table
        self._plan = plan
        self._output_mode = output_mode
        self._leftovers = leftovers
        self._emits_on_watermark = emits_on_watermark
        self._timer_seconds = timer_seconds

    def finish(self) -> None:
        if self._timer_seconds is not None and not self.is_closed:
            self._run_out_timers()
        super().finish()

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def _emits_when_idle(self) -> bool:
        return self._emits_on_watermark

    def _run_out_timers(self) -> None:
        """Process the available input, then run until a batch starts after all timers expire."""
        query = self.start(availableNow=True)
        deadline = None
        try:
            while not query.awaitTermination(0.1):
                if (progress := query.lastProgress) and not progress.numInputRows:
                    batch_start = datetime.fromisoformat(progress.timestamp)
                    deadline = deadline or batch_start + timedelta(
                        seconds=self._timer_seconds
                    )
                    if batch_start > deadline:
                        return
        finally:
            query.stop()

    def _write_stream(self, feed: DataFrame) -> DataStreamWriter:
        results = self._plan(feed).select(self.table.schema.names)
        return results.writeStream.outputMode(self._output_mode).foreachBatch(
            self._write
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if not self._emit(batch_df, self.table, batch_id):
                # The batch is already in the table, but must be evaluated for the state to advance.
                batch_df.write.format("noop").mode("append").save()

    def _flush(self, last_batch_id: int) -> None:
        if self._leftovers:
            pending_df = self._leftovers(self._read_state())
            self._write(pending_df.select(self.table.schema.names), _CLOSING)
