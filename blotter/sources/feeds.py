"""Split a stored table into a feed of chunks that a stream reads one per micro-batch."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import settings
from blotter.operators.skew import join_summary
from blotter.storage import SharedPath

_LARGEST_FILE, _SMALLEST_FILE = 128 * 2**20, 2**19


@dataclass(frozen=True)
class FeedChunks:
    """A feed layout of ``count`` ascending publish-time ranges, ``files_each`` files per range."""

    count: int
    files_each: int

    @classmethod
    def for_table(cls, spark: SparkSession, path: str, at_least: int = 3) -> FeedChunks:
        """Size chunks to fit one micro-batch each, with enough files to use the available cores."""
        size_bytes = SharedPath(spark, path).size()
        num_chunks = max(
            at_least, math.ceil(size_bytes / settings.get_replay_slice_bytes(spark))
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            size_bytes // num_chunks // _SMALLEST_FILE,
        )
        return cls(
            num_chunks,
            max(1, parallelism, math.ceil(size_bytes / num_chunks / _LARGEST_FILE)),
        )

    @property
    def files(self) -> int:
        return self.count * self.files_each

    @property
    def source_options(self) -> dict[str, str]:
        """File source options that make Spark read one chunk per micro-batch."""
        return {"maxFilesPerTrigger": str(self.files_each)}

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the 1-based chunk number as ``piece``. ``df`` must cover every feed ``file_name``."""
        file_index = (
            F.row_number().over(Window.orderBy(F.length("file_name"), "file_name")) - 1
        )
        chunk_number = (
            (F.floor(file_index / self.files_each) + 1).cast("int").alias("piece")
        )
        return join_summary(
            df, df.select("file_name").distinct().select("*", chunk_number), "file_name"
        )
