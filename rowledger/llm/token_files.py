"""Token ids in Arrow files of equal-length sequences, readable in place.

The ids of all documents form one stream, cut into sequences of equal length.
Each file holds record batches with two fixed-size lists: ``ids`` and ``mask``
(false for the padding at the file's end). Sequence ``i`` lies at a known place
of the memory-mapped file, so it is read without copying. A second file beside
it lists the documents and their lengths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .text_batches import quoted, slices

SEQUENCES_PER_BATCH = 512
MANIFEST = pa.schema({"part": pa.int32(), "path": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()})


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a Spark path. Its scheme must be one that Arrow knows."""
    path = path.replace("s3a://", "s3://", 1)
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


class SequenceFile:
    """Writes a stream of ids as equal-length sequences with their masks."""

    def __init__(self, sink, length: int, dtype: str):
        self.length, self.dtype = length, np.dtype(dtype)
        self.rest, self.held = [], 0
        kinds = pa.list_(pa.from_numpy_dtype(self.dtype), length), pa.list_(pa.bool_(), length)
        self.schema = pa.schema(dict(zip(("ids", "mask"), kinds)))
        self.writer = pa.ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray, valid: int) -> None:
        mask = np.arange(len(ids)) < valid
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.held += len(ids)
        block = self.length * SEQUENCES_PER_BATCH
        if self.held >= block:
            ids = np.concatenate(self.rest)
            for start in range(0, len(ids) - block + 1, block):
                self._write(ids[start : start + block], block)
            self.rest = [ids[len(ids) // block * block :].copy()]
            self.held = len(self.rest[0])

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.rest)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


def write_token_files(df: DataFrame, folder: str, encode, order: str, length: int = 2048, dtype: str = "<u4",
                      text: str = "text", end_id: int = 1) -> list:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``order``.

    ``encode`` is called in the tasks and returns a function from texts to packed
    ids of ``dtype``. Spark range-partitions the rows, so file ``part`` holds what
    comes before file ``part + 1``. A task that runs again writes files of its
    own; only the files named in the returned manifest (one row per file, in
    order) count. Null keys come first; rows of equal key are ordered by a
    hash of their text; a null text is empty. An empty table gives an empty manifest.
    """
    source = df.select(quoted(order).alias("key"), quoted(text).alias("text"))
    kind = source.schema["key"].dataType
    if kind.typeName() not in ("byte", "short", "integer", "long", "string"):
        raise TypeError(f"documents are ordered by an integer or string column, not {kind.simpleString()}")
    rows = source.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"), "text")
    end = np.array([end_id], dtype)

    def run(batches):
        to_ids, part, out = encode(), TaskContext.get().partitionId(), None
        sizes, keys = [], []
        for batch in slices(batches, "text"):
            if out is None:
                fs, base = file_system(folder)
                fs.create_dir(base, recursive=True)
                name = f"part-{part:06d}-{uuid.uuid4().hex}"
                sink = fs.open_output_stream(f"{base}/{name}.arrow")
                out = SequenceFile(sink, length, dtype)
            packed = to_ids(["" if t is None else t for t in batch.column(1).to_pylist()])
            for ids in packed:
                ids = np.append(np.frombuffer(ids, dtype), end)
                sizes.append(len(ids))
                out.add(ids)
            keys.append(batch.column(0))
        if out is not None:
            out.close()
            sink.close()
            index = pa.table({"key": pa.chunked_array(keys), "n_tokens": pa.array(sizes, pa.int64())})
            with fs.open_output_stream(f"{base}/{name}.docs.arrow") as file, pa.ipc.new_file(file, index.schema) as writer:
                writer.write_table(index)
            yield _rows([(part, f"{folder}/{name}", len(sizes), sum(sizes))], MANIFEST)

    return sorted(rows.mapInArrow(run, from_arrow_schema(MANIFEST)).collect(), key=lambda r: r.part)


class TokenFile:
    """One written file, memory-mapped where the file system allows it."""

    def __init__(self, path: str):
        fs, base = file_system(path)
        local = isinstance(fs, pafs.LocalFileSystem)
        open_file = (lambda p: pa.memory_map(p)) if local else fs.open_input_file
        self.reader = pa.ipc.open_file(open_file(f"{base}.arrow"))
        self.docs = pa.ipc.open_file(open_file(f"{base}.docs.arrow")).read_all()
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of sequence ``i``."""
        batch, row = self.reader.get_batch(i // SEQUENCES_PER_BATCH), i % SEQUENCES_PER_BATCH
        ids, mask = (batch.column(k).slice(row, 1).flatten() for k in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[object, np.ndarray]]:
        """Key and ids of each document, in order."""
        batches = (self.reader.get_batch(i) for i in range(self.reader.num_record_batches))
        held = np.empty(0, self.reader.schema.field("ids").type.value_type.to_pandas_dtype())
        for part in self.docs.to_batches(max_chunksize=8192):
            for key, size in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                while len(held) < size:
                    new = next(batches)
                    held = np.concatenate([held, new.column(0).flatten().to_numpy()])
                yield key, held[:size]
                held = held[size:]


def read_token_files(spark: SparkSession, manifest: list, key: str, kind: str = "long") -> DataFrame:
    """The documents in written files: key, ``start`` (tokens of all earlier documents), ``n_tokens``
    and ``ids`` (packed little-endian unsigned 32-bit integers). One task reads one file at a time.
    """
    schema = f"`{key}` {kind}, start long, n_tokens long, ids binary"
    starts = accumulate((r.n_tokens for r in manifest), initial=0)
    files = [(r.path, start) for r, start in zip(manifest, starts)]
    source = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))

    def run(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for name, ids in TokenFile(path).documents():
                    rows.append((name, start, len(ids), ids.astype("<u4").tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 20:
                        yield _rows(rows, arrow)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows, arrow)

    arrow = pa.schema({key: pa.string() if kind == "string" else pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()})
    return source.mapInArrow(run, schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def checksum_of_ids(ids) -> F.Column:
    """Unsigned CRC-32 of packed ids."""
    return F.crc32(ids)
