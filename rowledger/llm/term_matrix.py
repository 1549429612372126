"""A sparse document-term matrix of a whole corpus, in shards.

Each shard holds the word counts of some thousand documents in compressed sparse rows:
``starts`` (where each document's entries begin), ``terms`` and ``counts``. Terms are
numbered by one dictionary for the whole corpus. A task first numbers the words of its
own shard, so only a shard's distinct words are dealt out to get their corpus-wide number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shards import kept_table, one_list, packed, unpacked
from .text_batches import columns_except, quoted, slices

#: Text bytes of the documents in one shard; a longer text makes a longer shard.
SHARD_BYTES = 32 << 20


def count_words(texts: list[bytes], codes: defaultdict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of each text (their number, their word codes, their counts); new words get the next code."""
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    found = np.fromiter(map(codes.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    keys = np.sort(np.repeat(np.arange(len(texts)) << 32, sizes) | found)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    entries = keys[first]
    counts = np.diff(first, append=len(keys)).astype("<u4")
    return np.bincount(entries >> 32, minlength=len(texts)), entries.astype("<u4"), counts


def _word_shards(df: DataFrame, text: str, keep, characters: Mapping[str, str]) -> DataFrame:
    """Shards whose terms are numbered by their own list of words."""
    kept = [c for c in columns_except(df, characters) if keep is None or c in keep]
    source = df.select(*[quoted(c) for c in kept], quoted(text).alias("__text"))
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("rows", T.ArrayType(T.StructType([*source.schema.fields[:-1], *[T.StructField(c, T.LongType()) for c in characters]]))),
            *[T.StructField(name, T.BinaryType()) for name in ("starts", "codes", "counts")],
            T.StructField("words", T.ArrayType(T.StringType())),
        ]
    )

    def run(batches):
        shard = TaskContext.get().partitionId() << 33
        rows, sizes, entries, counts, held = [], [], [], [], 0
        codes = defaultdict()
        codes.default_factory = codes.__len__

        def result():
            starts = np.append(0, np.cumsum(np.concatenate(sizes)))
            words = pa.array(list(codes), pa.binary()).cast(pa.string())
            arrays = [packed(starts, "<i8"), packed(np.concatenate(entries), "<u4"), packed(np.concatenate(counts), "<u4"), one_list([words])]
            return pa.RecordBatch.from_arrays([pa.array([shard]), one_list(rows), *arrays], names=schema.fieldNames())

        for part in slices(batches, "__text"):
            texts = [t or b"" for t in part.column(len(kept)).cast(pa.binary()).to_pylist()]
            for into, new in zip((sizes, entries, counts), count_words(texts, codes)):
                into.append(new)
            found = [pa.array([len(t) - len(t.translate(None, c.encode("ascii"))) for t in texts], pa.int64()) for c in characters.values()]
            rows.append(pa.StructArray.from_arrays([*part.columns[:-1], *found], [*kept, *characters]))
            held += sum(map(len, texts))
            if held >= SHARD_BYTES:
                yield result()
                shard, held = shard + 1, 0
                for x in (rows, sizes, entries, counts, codes):
                    x.clear()
        if rows:
            yield result()

    return source.mapInArrow(run, schema)


def _numbered(words: DataFrame) -> DataFrame:
    """Each shard's words with their corpus-wide number ``term``: ``own``, ``place``, ``term``.

    All rows of a word lie in one task, which numbers words as they come. The numbers are kept in the
    shared folder: were they worked out anew for a lost executor, words could come in another order.
    """

    def run(batches):
        terms, first = defaultdict(), TaskContext.get().partitionId() << 33
        terms.default_factory = lambda: first + len(terms)
        for batch in batches:
            found = pa.array(map(terms.__getitem__, batch.column(2).cast(pa.binary()).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["own", "place", "term"])

    return kept_table(words.repartition("word").mapInArrow(run, "own long, place int, term long"), "dictionary")


@dataclass
class Shard:
    """Word counts of some documents in compressed sparse rows; ``rows`` holds the other columns of the documents."""

    rows: pa.StructArray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.counts, dtype=np.int64))[self.starts])


def map_shards(
    df: DataFrame, fn: Callable[[Shard], list[pa.Array]], schema: Callable[[T.StructType], T.StructType],
    text: str = "text", keep=None, characters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``fn`` to each shard of the document-term matrix of all texts; it returns the columns of ``schema``.

    Words are runs without ASCII white space, case-sensitive. Null and empty texts have no entries,
    repeated rows one set each, and an empty table gives no shards. ``rows`` holds the kept input columns
    and one for each of ``characters``: how often any of some ASCII characters occur in the text.
    ``schema`` gets the type of ``rows``.
    """
    shards = kept_table(_word_shards(df, text, keep, characters or {}), "terms")
    numbers = _numbered(shards.select("shard", F.posexplode("words").alias("place", "word")))
    result = schema(shards.schema["rows"].dataType.elementType)

    def run(shard: pa.Table, own: pa.Table) -> pa.Table:
        terms = np.empty(own.num_rows, np.int64)
        terms[own["place"].to_numpy()] = own["term"].to_numpy()
        rows = shard["rows"].combine_chunks().flatten()
        matrix = Shard(rows, unpacked(shard["starts"], "<i8"), terms[unpacked(shard["codes"], "<u4")], unpacked(shard["counts"], "<u4"))
        return pa.table(fn(matrix), names=result.fieldNames())

    return shards.drop("words").groupBy("shard").cogroup(numbers.groupBy("own")).applyInArrow(run, result)


def term_matrix(df: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """The document-term matrix, one row for each shard: ``rows``, ``starts``, ``terms`` and ``counts``.

    Entries ``starts[i]`` to ``starts[i + 1]`` belong to document ``i`` of ``rows``. They are packed as
    64-bit integers, ``counts`` as 32-bit integers. For odd input see :func:`map_shards`.
    """
    packed_types = [T.StructField(name, T.BinaryType()) for name in ("starts", "terms", "counts")]

    def run(shard: Shard) -> list[pa.Array]:
        arrays = packed(shard.starts, "<i8"), packed(shard.terms, "<i8"), packed(shard.counts, "<u4")
        return [one_list([shard.rows]), *arrays]

    return map_shards(df, run, lambda rows: T.StructType([T.StructField("rows", T.ArrayType(rows)), *packed_types]), text, keep)


def word_totals(df: DataFrame, text: str = "text", keep=None, characters: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``n_words`` (the row sums of the document-term matrix) and ``n_distinct`` (its nonzero counts).

    For ``characters`` and odd input see :func:`map_shards`.
    """
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())]
    kept = [c for c in columns_except(df, ["n_words", "n_distinct"]) if keep is None or c in keep]

    def run(shard: Shard) -> list[pa.Array]:
        return [*shard.rows.flatten(), pa.array(shard.row_sums()), pa.array(np.diff(shard.starts))]

    return map_shards(df, run, lambda rows: T.StructType([*rows.fields, *added]), text, kept, characters)
