"""Jobs that validate every delivery and process each micro-batch with DataFrame steps.

A single streaming query decodes the feed and applies at most one Spark stateful operator.
``foreachBatch`` then quarantines invalid deliveries and passes the valid ones to the steps.
All progress is stored in Spark's checkpoint: the offsets, the operator state, and the publish-time
watermark, which serves as the stream clock. A retried batch repeats the same writes, which are
idempotent. A batch's writes therefore need no ordering and run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter import schemas, settings
from blotter.concurrency import SubmitFn, side_work
from blotter.functions.times import from_micros, to_millis
from blotter.operators.skew import drop_batch_duplicates
from blotter.sources.messages import MessageDecoder
from blotter.sources.sinks import AppendTable
from blotter.storage import materialize_with_aggregates, empty_dataframe, scratch_scope
from blotter.streaming import watermarks
from blotter.streaming.job import JobConfig, StreamJob, Table

# Quarantine reason for a message that would have been accepted had it arrived in publish order.
OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class MicroBatch:
    """The micro-batch passed to each step.

    Attributes:
        number: Zero-based batch ID, stable across retries.
        rows: The valid messages, or the output of the job's stateful operator. Materialized, so
            repeated reads are cheap.
        size: The row count of ``rows``.
        start_micros: The stream clock before this batch: the maximum publish time seen so far,
            truncated to milliseconds.
        end_micros: The stream clock after this batch.
        aside: Submits an action to run in the background. The batch is committed only after
            that action has also succeeded.
    """

    number: int
    rows: DataFrame
    size: int
    start_micros: int
    end_micros: int
    aside: SubmitFn

    @property
    def start(self) -> Column:
        return from_micros(F.lit(self.start_micros))

    @property
    def end(self) -> Column:
        return from_micros(F.lit(self.end_micros))

    @property
    def arrival(self) -> Column:
        """A message's publish time, or the stream clock if the message arrives out of order."""
        return F.greatest("publish_time", self.start)


@dataclass(frozen=True)
class Output:
    """A step that returns a batch's result rows (or None), and its target table.

    Set ``holds_back`` for a step that buffers results, so that it also runs on empty batches that
    advance the stream clock, and when the job closes.
    """

    step: Callable[[MicroBatch], DataFrame | None]
    table: Table
    holds_back: bool = False


@dataclass(frozen=True)
class StatefulOperator:
    """A stateful stage of the streaming query.

    Attributes:
        plan: Transforms the stream of valid messages, whose watermark is the stream clock.
        leftovers: For operators that buffer results, builds the pending results from the
            operator's rows in the ``statestore`` source.
        settings: Session settings that the operator requires.
    """

    plan: Callable[[DataFrame, watermarks.StreamClock], DataFrame]
    leftovers: Callable[[DataFrame], DataFrame] | None = None
    settings: Mapping[str, str] = field(default_factory=dict)


def deduplicate_messages(deadline: Column) -> StatefulOperator:
    """Build a deduplication operator whose state expires when the stream clock reaches ``deadline``."""

    def plan(messages: DataFrame, clock: watermarks.StreamClock) -> DataFrame:
        deduped = drop_batch_duplicates(
            messages.filter(F.col("publish_time") < deadline), "message_id"
        )
        return (
            clock.govern(deduped, deadline)
            .dropDuplicates(["message_id", "time"])
            .drop("time")
        )

    return StatefulOperator(plan, settings=settings.ROCKSDB_STATE)


class MessageJob(StreamJob):
    """Passes valid messages to the output steps and writes the rest to a quarantine table.

    ``deadline`` is an expression over ``event_time`` giving the stream time at which a message
    expires. A message published before its deadline but delivered after it is also quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        decoder: MessageDecoder,
        outputs: Output | Mapping[str, Output],
        operator: StatefulOperator | None = None,
        deadline: Column | None = None,
    ):
        super().__init__(spark, config, operator.settings if operator else {})
        self.outputs = (
            {"target": outputs} if isinstance(outputs, Output) else dict(outputs)
        )
        quarantine_path = config.quarantine or f"{self._checkpoint}/quarantine"
        self.quarantine = AppendTable(spark, quarantine_path, schemas.QUARANTINE)
        self._decoder = decoder
        self._operator = operator
        self._deadline = (
            F.lit(None).cast("timestamp_ntz") if deadline is None else deadline
        )

    def read(self, output: str = "target") -> DataFrame:
        return self.outputs[output].table.read()

    @property
    def _emits_when_idle(self) -> bool:
        return bool(self._operator and self._operator.leftovers)

    def _write_stream(self, feed: DataFrame) -> DataStreamWriter:
        return self._plan(feed).writeStream.foreachBatch(self._process)

    def _plan(self, feed: DataFrame) -> DataFrame:
        """Return every delivery with its ``reason`` and ``deadline``, and the step input as ``row``."""
        clock = watermarks.StreamClock(feed)
        decoder = self._decoder
        if self.config.log_decoded:
            decoder = replace(decoder, fields=schemas.PAYLOAD_FIELDS)
        elif self._operator:
            decoder = replace(decoder, fields=[])

        def struct_if_valid(columns: list[str], name: str) -> Column:
            return F.when(F.isnull("reason"), F.struct(*columns)).alias(name)

        columns = [*schemas.QUARANTINE.names, self._deadline.alias("deadline")]
        if self.config.log_decoded:
            columns.append(struct_if_valid(decoder.columns, "decoded"))
        if self._operator is None:
            columns.append(struct_if_valid(self._decoder.columns, "row"))
            return clock.govern(decoder.inspect(clock.feed).select(columns)).drop(
                "time"
            )
        messages = self._decoder.decode(clock.feed)
        rows = self._operator.plan(messages, clock).selectExpr("struct(*) AS row")
        return (
            decoder.inspect(feed)
            .select(columns)
            .unionByName(rows, allowMissingColumns=True)
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        start = watermarks.read_clock_after_batch(self._commits, batch_id - 1)
        with scratch_scope(self.spark), side_work(self.spark) as submit:
            materialized, (max_publish_millis, invalid_count, row_count) = self._store(
                batch_df, start
            )
            if invalid_count:
                invalid = materialized.filter("reason IS NOT NULL").select(
                    "delivery.*", "reason"
                )
                submit(self.quarantine.write_batch, invalid, self._writer_id, batch_id)
            if self.config.log_decoded and max_publish_millis is not None:
                decoded = materialized.filter("decoded IS NOT NULL").select("decoded.*")
                self.config.log_decoded(decoded, f"{self._writer_id}-{batch_id}")
            end = (
                start
                if max_publish_millis is None
                else max(start, 1000 * max_publish_millis)
            )
            rows = materialized.filter("reason IS NULL AND row IS NOT NULL").select(
                "row.*"
            )
            self._run(MicroBatch(batch_id, rows, row_count, start, end, submit))

    def _store(self, batch_df: DataFrame, clock_micros: int) -> tuple[DataFrame, tuple]:
        """Compute the batch once, materializing invalid deliveries and the rows for steps or logging.

        Spark disables adaptive query execution in a stateful query's session, but the steps need it
        to handle skewed joins. The rows are therefore read back in the job's session.
        """
        deadline = F.col("deadline")
        clock = from_micros(F.lit(clock_micros))
        is_out_of_order = (F.col("publish_time") < deadline) & (deadline <= clock)
        flagged = batch_df.withColumn(
            "reason", F.coalesce("reason", F.when(is_out_of_order, OUT_OF_ORDER))
        )
        observation = Observation()
        projected = flagged.observe(
            observation, F.max(to_millis("publish_time")).alias("millis")
        ).select(
            F.when(F.isnotnull("reason"), F.struct(*schemas.MESSAGES.names)).alias(
                "delivery"
            ),
            *flagged.drop("deadline", *schemas.MESSAGES.names).columns,
        )
        count_exprs = "count(reason)", "count(if(reason IS NULL, row, NULL))"
        materialized, counts = materialize_with_aggregates(
            projected.dropna(how="all"), *count_exprs, reader=self.spark
        )
        return materialized, (observation.get["millis"], *counts)

    def _flush(self, last_batch_id: int) -> None:
        if self._emits_when_idle:
            pending = self._operator.leftovers(self._read_state())
            rows, (row_count,) = materialize_with_aggregates(pending, "count(*)")
        else:
            empty_messages = empty_dataframe(self.spark, schemas.MESSAGES)
            rows = self._decoder.decode(empty_messages)
            row_count = 0
        start = watermarks.read_clock_after_batch(self._commits, last_batch_id)
        with side_work(self.spark) as submit:
            self._run(
                MicroBatch(
                    last_batch_id + 1,
                    rows,
                    row_count,
                    start,
                    watermarks.END_OF_TIME_MICROS,
                    submit,
                )
            )

    def _run(self, batch: MicroBatch) -> None:
        for name, output in self.outputs.items():
            if batch.size or (
                output.holds_back and batch.end_micros > batch.start_micros
            ):
                rows = output.step(batch)
                if rows is not None:
                    rows = rows.select(output.table.schema.names)
                    self._emit(rows, output.table, batch.number, name)
