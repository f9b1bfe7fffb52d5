"""JSON Lines logging of a stream's rows, for monitoring a running job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from blotter.sources.sinks import AppendTable

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LINE_SCHEMA = StructType().add("line", "string")


class JsonLog:
    """Writes each batch's rows exactly once, as JSON Lines files in a shared directory.

    Pass it to a job as ``log_decoded`` or ``log_emitted``; rows continue downstream unchanged.
    ``to_entries`` optionally transforms them into log entries. The first ``echo`` lines of each
    batch are also printed to the console. A ``compression`` codec such as ``gzip`` makes the files
    much smaller, and they can still be read with ``zcat``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        to_entries: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        echo: int = 0,
        compression: str | None = None,
    ):
        self._table = AppendTable(
            spark, path, _LINE_SCHEMA, file_format="text", compression=compression
        )
        self._entries, self._echo = to_entries, echo

    def __call__(self, rows: DataFrame, write_id: str) -> None:
        entries = self._entries(rows).selectExpr("struct(*) AS entry")
        line = F.to_json(
            _nullify_non_finite(F.col("entry"), entries.schema[0].dataType),
            JSON_OPTIONS,
        )
        files = self._table.add_files(entries.select(line.alias("line")), write_id)
        if self._echo and (lines := self._table.read(files).take(self._echo)):
            print(*(row.line for row in lines), sep="\n", flush=True)

    def read(self) -> DataFrame:
        """Return all log entries in a single ``line`` column."""
        return self._table.read()


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinity with null, since JSON cannot represent them."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(F.abs(value) < float("inf"), value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _nullify_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
