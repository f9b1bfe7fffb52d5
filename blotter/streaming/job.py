"""Shared configuration and lifecycle management for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter import settings
from blotter.sources.messages import read_message_stream
from blotter.sources.sinks import AppendTable, KeyedTable
from blotter.storage import SharedPath, materialize, scratch_scope

_NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

Table = AppendTable | KeyedTable
# Called with a batch's rows and a batch name that is stable across retries.
RowLogger = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class JobConfig:
    """Source, sink and checkpoint configuration for a streaming job.

    Attributes:
        source: A directory in which message files arrive in publish order, or a Kafka topic.
        target: The output table; created if it does not exist.
        checkpoint: The job's checkpoint directory on shared storage. Pass the same one to resume.
        quarantine: The table for invalid messages; defaults to a directory in the checkpoint.
        max_rows_per_file: The maximum number of rows per file in an append table.
        log_decoded: A callback, such as a ``JsonLog``, for each batch's decoded rows.
        log_emitted: A callback for each batch's output rows.
        source_format: ``parquet``, ``json`` or ``kafka``.
        source_options: Options for the Spark source, such as ``maxFilesPerTrigger``.
        decode_tasks: Repartition each batch into this many tasks; for sources with few partitions.
        state_partitions: A new job's state partition count; defaults to the shuffle partition count.
    """

    source: str
    target: str
    checkpoint: str
    quarantine: str | None = None
    max_rows_per_file: int | None = None
    log_decoded: RowLogger | None = None
    log_emitted: RowLogger | None = None
    source_format: str = "parquet"
    source_options: Mapping[str, str] = field(default_factory=dict)
    decode_tasks: int | None = None
    state_partitions: int | None = None


class StreamJob(ABC):
    """A streaming query over the message feed that writes each result exactly once."""

    def __init__(
        self, spark: SparkSession, config: JobConfig, query_settings: Mapping[str, str]
    ):
        self.spark = spark
        self.config = config
        self._checkpoint = SharedPath(spark, config.checkpoint)
        self._commits = self._checkpoint / "query/commits"
        self._query_settings = query_settings
        writer_id_path = self._checkpoint / "writer"
        if not writer_id_path.exists():
            writer_id_path.write_text(uuid.uuid4().hex)
        self._writer_id = writer_id_path.read_text()

    @property
    def is_closed(self) -> bool:
        """Whether the feed has been marked as ended."""
        return (self._checkpoint / "closed").exists()

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the query, passing any arguments to ``DataStreamWriter.trigger``."""
        return self._start({}, **trigger_kwargs)

    def catch_up(self) -> None:
        """Process all available data and stop. Open windows stay open for the next run."""
        self._take_available(idle_batch=self._emits_when_idle)

    def close(self) -> None:
        """Mark the feed as ended and flush all pending results. The job must be stopped.

        Safe to retry after a partial failure.
        """
        if not self.is_closed:
            if (self._checkpoint / f"query/offsets/{self._last_batch + 1}").exists():
                self._take_available(idle_batch=False)
            (self._checkpoint / "closed").write_text("")
        if self._last_batch >= 0:
            with scratch_scope(self.spark):
                self._flush(self._last_batch)

    def finish(self) -> None:
        """Process all available data and close the job."""
        if not self.is_closed:
            self._take_available(idle_batch=False)
        self.close()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the target table."""

    @property
    @abstractmethod
    def _emits_when_idle(self) -> bool:
        """Whether a watermark advance emits results only in the next batch, even a no-data batch."""

    @abstractmethod
    def _write_stream(self, feed: DataFrame) -> DataStreamWriter:
        """Build the streaming query from the feed to the target table."""

    @abstractmethod
    def _flush(self, last_batch_id: int) -> None:
        """Emit the results that are still pending."""

    @property
    def _last_batch(self) -> int:
        return max(map(int, self._commits.names()), default=-1)

    def _session(self, extra_settings: Mapping[str, str]) -> SparkSession:
        num_partitions = self.config.state_partitions
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        session_settings = {
            **shuffle_settings,
            **self._query_settings,
            **extra_settings,
        }
        return settings.clone_session(self.spark, session_settings)

    def _start(
        self, extra_settings: Mapping[str, str], **trigger_kwargs
    ) -> StreamingQuery:
        if self.is_closed:
            raise RuntimeError(
                f"the job at {self._checkpoint} was closed and cannot resume"
            )
        spark = self._session(extra_settings)
        config = self.config
        source_args = config.source, config.source_format, config.source_options
        feed = read_message_stream(spark, *source_args)
        if config.decode_tasks:
            feed = feed.repartition(config.decode_tasks)
        writer = self._write_stream(feed).option(
            "checkpointLocation", f"{self._checkpoint}/query"
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def _take_available(self, idle_batch: bool) -> None:
        self._start(
            {} if idle_batch else _NO_IDLE_BATCHES, availableNow=True
        ).awaitTermination()

    def _read_state(self) -> DataFrame:
        return (
            self._session({})
            .read.format("statestore")
            .load(f"{self._checkpoint}/query")
        )

    def _emit(
        self, df: DataFrame, table: Table, batch_id: int, output_name: str = "target"
    ) -> bool:
        log_rows = self.config.log_emitted
        batch_name = f"{self._writer_id}-{batch_id}-{output_name}"
        if log_rows and isinstance(table, AppendTable):
            return table.write_batch(
                df,
                self._writer_id,
                batch_id,
                lambda new_df: log_rows(new_df, batch_name),
            )
        if log_rows:
            df = materialize(df)
            log_rows(df, batch_name)
        return table.write_batch(df, self._writer_id, batch_id)
