"""Read and write token IDs as flat binary files with Elias-Fano encoded document boundaries.

A dataset is a directory of parts, each covering a range of document IDs in ascending order:

- ``NAME.bin`` holds the concatenated token IDs as little-endian unsigned integers of 2 bytes, or
  4 if the vocabulary requires it. A training job can memory-map it directly.
- ``NAME.idx`` holds an 8-byte magic number, the integer width, the first document ID, and two
  Elias-Fano sequences: the document boundaries in ``NAME.bin``, and the document IDs relative to
  the first.
- ``manifest`` is a Parquet table listing the parts. Each task attempt writes under a unique name
  and Spark commits the manifest last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import settings
from blotter.llm.arrays import Batches, lengths_to_bounds, find_run_bounds
from blotter.llm.documents import select_texts
from blotter.llm.elias_fano import EliasFano
from blotter.llm.tokenizing import broadcast_encoder, ids_to_binary_array
from blotter.llm.words import split_into_chunks
from blotter.storage import SharedPath, store

_MAGIC_BYTES = b"EFTOKEN1"
_HEADER_FORMAT = "<8sBq"
_IDS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize documents into a new dataset at ``path`` and return its manifest.

    ``end_id`` is appended to every document, so a null or empty text encodes to just that token.
    Empty input produces a dataset with no parts. See :mod:`blotter.llm.documents` for other edge
    cases. The path must be on a shared file system that PyArrow can also access.
    """
    folder = SharedPath(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    folder.make_folder()
    parts_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_write_part, folder=folder.uri, encoder=encoder, end_id=end_id),
            "name string, first_doc_id long, n_docs long, n_tokens long, index_bytes long",
        )
    )
    # The unpartitioned window runs in a single task, but the manifest has only one row per part.
    start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    return store(parts_df.withColumn("start", start_offset), f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the whole dataset. ``ids`` is a binary column of
    little-endian unsigned 32-bit integers.
    """
    folder = SharedPath(spark, path)
    parts_df = spark.read.parquet(f"{folder}/manifest").repartition(
        settings.get_shuffle_partitions(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return parts_df.mapInArrow(partial(_read_parts, folder=folder.uri), schema)


class TokenFile:
    """Reader for one part of a dataset, usable without Spark. ``part[i]`` is its ``i``-th document."""

    def __init__(self, folder: str, name: str):
        self._files, self._stem = FileSystem.from_uri(f"{folder}/{name}")
        with self._files.open_input_stream(f"{self._stem}.idx") as index_file:
            header = index_file.read(struct.calcsize(_HEADER_FORMAT))
            magic, self._width, self._first_doc_id = struct.unpack(
                _HEADER_FORMAT, header
            )
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{self._stem}.idx is not a token index")
            self._boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._doc_ids.size

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids_between(*self.offsets(np.array([index, index + 1])))

    def doc_ids(self, indices: np.ndarray) -> np.ndarray:
        return self._doc_ids.values_at(indices).view(np.int64) + self._first_doc_id

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the documents' token offsets in this part. Index ``len(part)`` gives the end offset."""
        return self._boundaries.values_at(indices).view(np.int64)

    def ids_between(self, start: int, end: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._stem}.bin") as data_file:
            data = data_file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}", end - start)


def _write_part(
    batches: Batches, folder: str, encoder: Broadcast, end_id: int
) -> Batches:
    chunks = split_into_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    fs, stem = FileSystem.from_uri(f"{folder}/{name}")
    width = 2 if max(encoder.value.largest_id, end_id) < 2**16 else 4
    doc_ids, lengths = [], []
    with fs.open_output_stream(f"{stem}.bin") as data_file:
        for chunk in chain([first_chunk], chunks):
            ids, bounds = encoder.value.encode(chunk["text"], end_id)
            data_file.write(ids.astype(f"<u{width}"))
            doc_ids.append(chunk["doc_id"].to_numpy().copy())
            lengths.append(np.diff(bounds))
    doc_ids = np.concatenate(doc_ids)
    bounds = lengths_to_bounds(np.concatenate(lengths))
    with fs.open_output_stream(f"{stem}.idx") as index_file:
        index_file.write(struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, width, doc_ids[0]))
        EliasFano.encode(bounds).write(index_file)
        EliasFano.encode(doc_ids - doc_ids[0]).write(index_file)
        stats = {
            "n_docs": len(doc_ids),
            "n_tokens": bounds[-1],
            "index_bytes": index_file.tell(),
        }
    yield pa.RecordBatch.from_pylist(
        [{"name": name, "first_doc_id": doc_ids[0], **stats}]
    )


def _read_parts(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        part = TokenFile(folder, entry["name"])
        offsets = part.offsets(np.arange(len(part) + 1))
        for start, end in pairwise(find_run_bounds(offsets[:-1] // _IDS_PER_READ)):
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": part.doc_ids(np.arange(start, end)),
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids_to_binary_array(
                        part.ids_between(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )
