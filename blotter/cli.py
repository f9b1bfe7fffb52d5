"""The ``blotter`` CLI: run a streaming job, a batch job or a predefined query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.functions.times import DAY
from blotter.plans import (
    counts,
    extracts,
    geography,
    late_data,
    predictions,
    quality,
    samples,
    streams,
)
from blotter.session import get_session
from blotter.sources.export import export_table
from blotter.sources.logs import JsonLog
from blotter.sources.tables import read_table
from blotter.storage import scratch_scope
from blotter.streaming import jobs
from blotter.streaming.job import JobConfig
from blotter.streaming.replay import replay


def _find_functions_with_parameter(
    parameter: str, *modules: ModuleType
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and parameter in inspect.signature(function).parameters
    }


JOBS = _find_functions_with_parameter("config", jobs)
QUERIES = _find_functions_with_parameter(
    "data_dir",
    counts,
    samples,
    extracts,
    quality,
    late_data,
    geography,
    predictions,
    streams,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for title, functions in (("Streaming jobs", JOBS), ("Queries", QUERIES)):
            print(f"{title}:")
            for name, function in functions.items():
                print(f"  {name}: {function.__doc__.splitlines()[0]}")
    else:
        spark = get_session(arguments.master, dict(arguments.conf))
        with scratch_scope(spark):
            arguments.run(spark, arguments)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=False)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(QUERIES[arguments.name](spark, arguments.data_dir), arguments)


def _count(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        counts.count_query_rows(spark, arguments.table, arguments.key, arguments.sql),
        arguments,
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    df = read_table(spark, arguments.table).withColumnRenamed(
        arguments.time_column, "event_time"
    )
    counts.backfill_window_counts(
        df, arguments.target, arguments.key, arguments.max_rows
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    export_table(
        spark,
        arguments.table,
        arguments.target,
        time=arguments.time_column,
        columns=arguments.columns,
        where=arguments.where,
        as_of=arguments.as_of,
        offset_seconds=arguments.offset,
        lookback_seconds=arguments.lookback,
        percent=arguments.rate,
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_factory = JOBS[arguments.name]
    if "incidents" in inspect.signature(job_factory).parameters:
        if not arguments.incidents:
            raise SystemExit(f"{arguments.name} needs --incidents")
        job_factory = partial(
            job_factory, incidents=read_table(spark, arguments.incidents)
        )
    logs = {
        stage: JsonLog(
            spark, f"{arguments.checkpoint}/logs/{stage}", echo=arguments.show
        )
        for stage in arguments.log
    }
    config = JobConfig(
        arguments.source,
        arguments.target,
        arguments.checkpoint,
        quarantine=arguments.quarantine,
        max_rows_per_file=arguments.max_rows,
        log_decoded=logs.get("decoded"),
        log_emitted=logs.get("emitted"),
        source_format=arguments.format,
        source_options=dict(arguments.option),
    )
    if arguments.mode == "replay":
        replay(job_factory, spark, config)
        return
    job = job_factory(spark, config)
    if arguments.mode == "live":
        job.start(processingTime=arguments.every).awaitTermination()
    elif arguments.mode == "catch-up":
        job.catch_up()
    else:
        job.close()


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        prog="blotter",
        epilog="A table is a catalog name, or a Parquet path if it has a slash.",
    )
    parser.add_argument("--master", help="the Spark master URL")
    parser.add_argument("--conf", help="a Spark setting", **setting_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the streaming jobs and the queries")

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.set_defaults(run=_query)

    count = subparsers.add_parser("count", help="count a table's rows per key")
    count.add_argument(
        "--sql", default="SELECT * FROM {source}", help="the rows to count"
    )
    count.set_defaults(run=_count)

    backfill = subparsers.add_parser(
        "backfill", help="append 10-second counts from a stored table"
    )
    backfill.set_defaults(run=_backfill)

    export = subparsers.add_parser(
        "export", help="write a slice of a table as messages"
    )
    export.add_argument("--columns", nargs="+", default=schemas.PAYLOAD_FIELDS)
    export.add_argument("--where", default="true", help="a SQL filter")
    export.add_argument(
        "--as-of", type=_utc_time, help="without it, the whole table is sent"
    )
    export.add_argument(
        "--offset", type=int, default=0, help="seconds from the slice to --as-of"
    )
    export.add_argument(
        "--lookback", type=int, default=DAY, help="the slice's length in seconds"
    )
    export.add_argument(
        "--rate", type=int, default=100, help="the percentage of incidents to send"
    )
    export.set_defaults(run=_export)

    stream = subparsers.add_parser("stream", help="run a streaming job")
    stream.add_argument("name", choices=JOBS, metavar="name")
    stream.add_argument("source", help="a folder of messages, or a Kafka topic")
    stream.add_argument(
        "--checkpoint", required=True, help="pass the same folder to resume"
    )
    stream.add_argument(
        "--mode",
        choices=("live", "catch-up", "close", "replay"),
        default="live",
        help="run on; take what has arrived; emit what is open, for good; stream a stored log",
    )
    stream.add_argument(
        "--every", default="10 seconds", help="the interval between micro-batches"
    )
    stream.add_argument(
        "--format", choices=("parquet", "json", "kafka"), default="parquet"
    )
    stream.add_argument("--option", help="an option for the source", **setting_kwargs)
    stream.add_argument("--quarantine", help="the table for unusable messages")
    stream.add_argument(
        "--incidents", help="the stored table, for jobs that start from it"
    )
    stream.add_argument(
        "--log",
        choices=("decoded", "emitted"),
        action="append",
        default=[],
        help="write these rows as JSON lines under logs/ in the checkpoint",
    )
    stream.add_argument(
        "--show", type=int, default=50, help="logged rows to print per batch"
    )
    stream.set_defaults(run=_stream)

    for command in (count, backfill, export):
        command.add_argument("table")
    for command in (backfill, export, stream):
        command.add_argument("target")
    for command in (backfill, export):
        command.add_argument("--time-column", default="event_time")
    for command in (count, backfill):
        command.add_argument("--key", default="pddistrict")
    for command in (backfill, stream):
        command.add_argument(
            "--max-rows", type=int, help="a cap on the rows per written file"
        )
    for command in (query, count):
        command.add_argument("--output", help="a new folder for the result as Parquet")
        command.add_argument(
            "--show", type=int, default=50, help="else, how many rows to print"
        )
    return parser
