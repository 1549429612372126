"""Running a Python function over whole texts in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handed to a function at once; a longer text comes alone, in full.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, never cutting a row.

    After the last one, Arrow's unused memory goes back to the system: Spark keeps Python workers for later tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns of ``df`` whose names do not clash with ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def quoted(name: str):
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(
    df: DataFrame,
    text: str,
    added: T.StructType,
    fn: Callable[[list[str]], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns ``added``, computed by ``fn`` from lists of whole texts.

    ``fn`` gets the texts of up to :data:`SLICE_BYTES` (a null text as the empty
    string) and returns one Arrow array per added column. ``keep`` names the
    input columns to carry along (default: all). An added column replaces an
    input column of the same name.
    """
    kept = [c for c in columns_except(df, added.fieldNames()) if keep is None or c in keep]
    source = df.select(*[quoted(c) for c in kept], quoted(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])
    names = schema.fieldNames()

    def run(batches):
        for part in slices(batches, "__text"):
            texts = ["" if t is None else t for t in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *fn(texts)], names=names)

    return source.mapInArrow(run, schema)


def int_lists(buffers: Sequence[bytes], dtype: str = "<i4") -> pa.ListArray:
    """Lists of 32-bit integers from their packed little-endian bytes."""
    sizes = np.fromiter(map(len, buffers), np.int64, len(buffers)) // 4
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(buffers), dtype)))
