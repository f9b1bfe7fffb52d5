"""Global aggregations over the whole stream, backed by Spark's state store.

Each task pre-aggregates its messages before the shuffle, so a hot key sends only a few rows to its
state. Records are shuffled and stored as JSON, because pandas would lose precision on large
integers in a column that contains nulls.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter import settings
from blotter.functions.columns import is_non_empty
from blotter.functions.hashing import DEFAULT_SEED, priority
from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import utc_date, to_micros
from blotter.operators.sketches import misra_gries_summary
from blotter.schemas import UNRESOLVED
from blotter.streaming.message_job import MicroBatch, StatefulOperator
from blotter.streaming.watermarks import StreamClock

register_pickle_by_value(__name__)

FrameIterator = Iterator[pd.DataFrame]

_APPEND_NO_TIMEOUT = "append", GroupStateTimeout.NoTimeout


def running_sample(key: str, k: int, seed: int = DEFAULT_SEED) -> StatefulOperator:
    """Maintain a bottom-k sample: the ``k`` lowest-priority messages seen so far for each key.

    Emits the sample of each key in the batch, ranked by ``slot``. Duplicates count towards
    ``n_seen`` but occupy a single slot.
    """

    def select_bottom_k(candidates: list[str]) -> list[str]:
        # Each JSON record starts with its priority, so a lexicographic sort orders by priority.
        return sorted(set(candidates))[:k]

    def pre_aggregate(frames: FrameIterator) -> FrameIterator:
        for frame in frames:
            groups = frame.groupby("key", dropna=False)
            yield pd.DataFrame(
                [
                    (group.key.iat[0], len(group), select_bottom_k(group.pick))
                    for _, group in groups
                ]
            )

    def update_state(
        group_key: tuple, frames: FrameIterator, state: GroupState
    ) -> FrameIterator:
        n_seen, sample = state.get if state.exists else (0, [])
        for frame in frames:
            n_seen += int(frame.n_seen.sum())
            sample = select_bottom_k(
                [*sample, *(record for records in frame.picks for record in records)]
            )
        state.update((n_seen, sample))
        yield pd.DataFrame(
            [(*group_key, n_seen, sample)], columns=["key", "n_seen", "picks"]
        )

    def build_plan(messages: DataFrame, clock: StreamClock) -> DataFrame:
        record_schema = messages.drop(key, "publish_time").schema
        state_schema = "n_seen long, picks array<string>"
        priority_col = F.coalesce(priority("message_id", seed), F.lit("")).alias(
            "priority"
        )
        candidates = messages.select(
            key, F.to_json(F.struct(priority_col, *record_schema.names))
        ).toDF("key", "pick")
        return (
            clock.govern(
                candidates.mapInPandas(pre_aggregate, f"key string, {state_schema}")
            )
            .groupBy("key")
            .applyInPandasWithState(
                update_state,
                f"key string, {state_schema}",
                state_schema,
                *_APPEND_NO_TIMEOUT,
            )
            .selectExpr("key", "n_seen", "posexplode(picks) AS (at, pick)")
            .withColumn("pick", F.from_json("pick", record_schema))
            .selectExpr(f"key AS {key}", "at + 1 AS slot", "pick.*", "n_seen")
        )

    return StatefulOperator(build_plan)


def frequent_items_summary(column: str, num_counters: int) -> StatefulOperator:
    """Maintain a single-row Misra-Gries summary of a string column's values so far.

    ``frequent`` holds at most ``num_counters`` values, each with an ``estimate`` that undercounts
    by less than ``total / num_counters``. Null and empty values are ignored.
    """
    state_schema = "total long, counts string"

    def pre_aggregate(frames: FrameIterator) -> FrameIterator:
        total, counts = 0, None
        for frame in frames:
            values = frame.value.dropna().tolist()
            total += len(values)
            counts = misra_gries_summary(
                Counter(counts) + Counter(values), num_counters
            )
        if counts is not None:
            yield pd.DataFrame([(total, json.dumps(counts))])

    def update_state(
        group_key: tuple, frames: FrameIterator, state: GroupState
    ) -> FrameIterator:
        total, counts_json = state.get if state.exists else (0, "{}")
        for frame in frames:
            counts = Counter()
            for partial_json in [counts_json, *frame.counts]:
                counts.update(json.loads(partial_json))
            total += int(frame.total.sum())
            counts_json = json.dumps(misra_gries_summary(counts, num_counters))
        state.update((total, counts_json))
        yield pd.DataFrame([(total, counts_json)], columns=["total", "counts"])

    def build_plan(messages: DataFrame, clock: StreamClock) -> DataFrame:
        values = messages.select(
            F.when(is_non_empty(column), F.col(column)).alias("value")
        )
        entries = F.map_entries(F.from_json("counts", "map<string, long>"))
        frequent = F.sort_array(
            entries.cast(f"array<struct<{column}: string, estimate: long>>")
        )
        return (
            clock.govern(
                values.mapInPandas(pre_aggregate, state_schema).withColumn(
                    "column", F.lit(column)
                )
            )
            .groupBy("column")
            .applyInPandasWithState(
                update_state, state_schema, state_schema, *_APPEND_NO_TIMEOUT
            )
            .select(F.lit(column).alias("column"), "total", frequent.alias("frequent"))
        )

    return StatefulOperator(build_plan)


def revisions(key: str, num_shards: int) -> StatefulOperator:
    """Emit a signed ``change`` by ``key``, day and outcome for each added or retracted version.

    The state holds the latest version of each incident. Versions already superseded during
    pre-aggregation are shuffled only as a ``passing`` count, and are both added and retracted.
    Spark calls Python once per state entry, so incidents are hashed into ``num_shards`` entries,
    each holding a table of versions.
    """
    version_cols = ["pdid", "sent", "message_id", "cell"]

    def pre_aggregate(frames: FrameIterator) -> FrameIterator:
        for frame in frames:
            versions = frame.drop_duplicates().sort_values(
                ["sent", "message_id", "cell"]
            )
            is_superseded = versions.duplicated("pdid", keep="last")
            yield versions[~is_superseded].assign(passing=0)
            superseded_counts = versions[is_superseded].groupby(["pdid", "cell"]).size()
            yield superseded_counts.reset_index(name="passing").assign(
                sent=0, message_id=0
            )

    def update_state(
        group_key: tuple, frames: FrameIterator, state: GroupState
    ) -> FrameIterator:
        incoming = pd.concat(frames, ignore_index=True)
        superseded_counts = incoming.loc[
            incoming.passing > 0, ["cell", "passing"]
        ].to_numpy()
        stored_frames = (
            [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        )
        new_versions = incoming.loc[incoming.passing == 0, version_cols]
        versions = pd.concat([*stored_frames, new_versions], ignore_index=True)
        is_affected = versions.pdid.isin(new_versions.pdid)
        candidates = versions[is_affected].drop_duplicates().sort_values(version_cols)
        is_superseded = candidates.duplicated("pdid", keep="last")
        additions = Counter(
            candidates.cell[candidates.index >= sum(map(len, stored_frames))].tolist()
        )
        retractions = Counter(candidates.cell[is_superseded].tolist())
        if additions:
            state.update(
                (
                    _serialize_rows(
                        pd.concat([versions[~is_affected], candidates[~is_superseded]])
                    ),
                )
            )
        for cell, count in superseded_counts:
            additions[cell] += count
            retractions[cell] += count
        if additions:
            changes = [
                *additions.items(),
                *((cell, -count) for cell, count in retractions.items()),
            ]
            yield pd.DataFrame(changes, columns=["cell", "change"])

    def build_plan(messages: DataFrame, clock: StreamClock) -> DataFrame:
        day = F.unix_date(utc_date("event_time")).alias("day")
        min_long = F.lit(-(2**63))
        is_unresolved = F.col("resolution").eqNullSafe(UNRESOLVED).alias("unresolved")
        versions = messages.select(
            "pdid",
            F.coalesce(to_micros("publish_time"), min_long).alias("sent"),
            F.coalesce("message_id", min_long).alias("message_id"),
            F.struct(key, day, is_unresolved).alias("cell"),
        )
        encoded = versions.withColumn("cell", F.to_json("cell"))
        pre_aggregated = encoded.mapInPandas(
            pre_aggregate,
            "pdid long, sent long, message_id long, cell string, passing long",
        )
        return (
            clock.govern(
                pre_aggregated.withColumn(
                    "shard", F.pmod(F.xxhash64("pdid"), F.lit(num_shards))
                )
            )
            .drop("time")
            .groupBy("shard")
            .applyInPandasWithState(
                update_state,
                "cell string, change long",
                "kept binary",
                *_APPEND_NO_TIMEOUT,
            )
            .withColumn("cell", F.from_json("cell", versions.schema["cell"].dataType))
            .select("cell.*", "change")
        )

    return StatefulOperator(build_plan, settings=settings.ROCKSDB_STATE)


def _serialize_rows(rows: pd.DataFrame) -> bytes:
    table = pa.table({name: pa.array(rows[name]) for name in rows})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def count_changes(batch: MicroBatch, key: str) -> DataFrame:
    """Aggregate :func:`revisions` into daily ``incidents`` and ``unresolved`` deltas per key.

    Additions and retractions are emitted as separate rows, so a revision stays visible even if it
    arrives in the same batch as the original.
    """
    return (
        batch.rows.groupBy(
            key, F.date_from_unix_date("day").alias("event_date"), F.sign("change")
        )
        .agg(
            F.sum("change").alias("incidents"),
            F.expr("sum(if(unresolved, change, 0)) AS unresolved"),
        )
        .withColumn("changed_at", batch.end)
    )
