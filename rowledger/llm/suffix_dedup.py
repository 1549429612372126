"""Removing byte strings that occur more than once, by sorted suffixes.

A suffix array over every byte of a large corpus would be many times its size.
So each text chooses few suffixes by their content: of all strings of ``length``
bytes, each is stood for by the suffix inside it whose leading ``LEAD`` bytes hash
lowest. Equal strings choose the same suffix, wherever they stand.

1. The chosen suffixes are range-partitioned by their leading bytes at sampled
   splitters, sorted in each bucket by multikey quicksort, and compared
   with their neighbours. A suffix that is alone starts no repeated string. If the
   whole stretch that it stands for is equal, every string in it repeats.
2. Where neighbours agree only in part, and at the borders between buckets, where
   the neighbour is not at hand, all strings of the stretch are compared the same
   way by fingerprints of their two halves.

Leading bytes are ordered by fingerprints, since only equality of neighbours
matters. Each task first folds equal suffixes of its own, so a passage that a
third of all documents share reaches a bucket once per task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_root
from .text_batches import columns_except, quoted, slices

LEAD = 100
#: Bytes of one text looked at together; longer texts are taken in overlapping parts.
PART_BYTES = 1 << 19
#: Suffixes that a task folds at once.
FOLDED_ROWS = 1_500_000
#: Texts from which the borders between buckets are sampled, about so many.
SAMPLED_TEXTS = 2_000

_MULTIPLIER = 0x9E3779B97F4A7C15
STRETCH = "doc long, low int, high int, settled boolean, open boolean"
#: Suffixes of one task for one bucket travel as packed columns, a third of the size of single rows.
PACKED = {"first": "<i8", "second": "<i8", "doc": "<i8", "low": "<i4", "span": "<u4", "repeated": "?"}
SUFFIX = "bucket int, " + ", ".join(f"{c} binary" for c in PACKED)


@functools.lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, and a random number for each byte."""
    power = lambda x: np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(size, x, np.uint64)))
    bytes_ = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    return power(_MULTIPLIER), power(pow(_MULTIPLIER, -1, 1 << 64)), bytes_


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Fingerprints:
    """Fingerprints of any byte range of a buffer in constant time."""

    def __init__(self, data: np.ndarray):
        power, self.inverse, letters = _tables(PART_BYTES * 4)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        """Of the ranges of one length at every place."""
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])


def chosen_suffixes(data: np.ndarray, limits: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The suffixes that stand for all strings of ``length`` bytes in texts laid end to end.

    ``limits`` are the texts' borders. Returns, for each suffix, the fingerprints
    of its leading bytes and of the whole stretch, and the first and last place
    where a string that it stands for starts.
    """
    lead = min(LEAD, length)
    prints = Fingerprints(data)
    places = len(data) - lead + 1
    width = length - lead + 1
    order = prints.all_of(lead)
    ranked = (order & ~np.uint64((1 << 23) - 1)) | np.arange(places, dtype=np.uint64)  # ties: the first place
    padded = np.append(ranked, np.full(-places % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    chosen = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & np.uint64((1 << 23) - 1)).astype(np.int64)
    change = np.ones(starts, bool)
    change[1:] = chosen[1:] != chosen[:-1]
    # Strings that would cross a border between texts are none.
    inside = np.ones(starts, bool)
    for border in limits[1:-1].tolist():
        inside[max(0, border - length + 1) : border] = False
        if border < starts:
            change[border] = True
    change[1:] |= inside[1:] != inside[:-1]
    low = np.flatnonzero(change)
    high = np.append(low[1:], starts) - 1
    low, high = low[inside[low]], high[inside[low]]
    at = chosen[low]
    stretch = prints.of(low, high + length) ^ _mixed(((at - low) * 4096 + high - low).astype(np.uint64))
    return order[at], stretch | np.uint64(1), low, high


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Multikey quicksort: sort by the first key, then only what is equal so far by the next."""
    order = np.argsort(keys[0])
    for depth in range(1, len(keys)):
        same = np.ones(len(order), bool)
        for key in keys[:depth]:
            same[1:] &= key[order][1:] == key[order][:-1]
        group = np.cumsum(~same) + 1
        tied = same.copy()
        tied[:-1] |= same[1:]
        tied[:1] = len(order) > 1 and same[1]
        places = np.flatnonzero(tied)
        inner = np.lexsort((keys[depth][order[places]], group[places]))
        order[places] = order[places[inner]]
    return order


def _runs(same: np.ndarray) -> np.ndarray:
    """Whether each row equals the one before or after it; ``same`` compares it with the one before."""
    return same | np.append(same[1:], False)


def _joined(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge stretches of one text that follow each other."""
    if not len(doc):
        return doc, low, high
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order]
    start = np.ones(len(doc), bool)
    start[1:] = (doc[1:] != doc[:-1]) | (low[1:] != high[:-1] + 1)
    return doc[start], low[start], high[np.append(start[1:], True)]


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()]
    arrays = [pa.array(c).cast(kind) for c, kind in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=["doc", "low", "high", "settled", "open"])


class Buckets:
    """Deals suffixes to buckets by sampled borders, or evenly by fingerprint if there are none."""

    def __init__(self, count: int, borders: list[tuple[int, int]] | None = None):
        self.count = count
        self.borders = np.array(borders, np.int64).reshape(-1, 2).T if borders is not None else None

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        if self.borders is None:
            return (first % self.count).astype(np.int32)
        heads, tails = self.borders
        low, high = np.searchsorted(heads, first), np.searchsorted(heads, first, "right")
        for i in np.unique(low[high > low]).tolist():  # borders that fall between suffixes of equal leading bytes
            rows, end = np.flatnonzero((low == i) & (high > i)), int(np.searchsorted(heads, heads[i], "right"))
            low[rows] = i + np.searchsorted(tails[i:end], second[rows], "right")
        return low.astype(np.int32)

    def pack(self, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """One row for each bucket: one of each group of equal suffixes; the others are known to repeat.

        The known ones go along, spread by a fingerprint of their own place.
        """
        first, second, doc, low, high = (np.concatenate(x) for x in zip(*found))
        first, second = first.view(np.int64), second.view(np.int64)
        order = multikey_order(first, second)
        same, several = np.zeros(len(first), bool), np.zeros(len(first), bool)
        equal = np.zeros(len(first), bool)
        equal[1:] = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
        same[order], several[order] = equal, _runs(equal)
        known = _joined(doc[same], low[same], high[same])
        own = _mixed(known[0].astype(np.uint64) + known[1].astype(np.uint64)).view(np.int64)
        parts = [first[~same], second[~same], doc[~same], low[~same], (high - low)[~same], several[~same]]
        extra = [own, np.zeros(len(own), np.int64), known[0], known[1], known[2] - known[1], np.ones(len(own), bool)]
        columns = [np.concatenate(x) for x in zip(parts, extra)]
        bucket = self.of(*columns[:2])
        order = np.argsort(bucket, kind="stable")  # texts stay together, which compresses well
        filled, starts = np.unique(bucket[order], return_index=True)
        packed = [pa.array(filled)]
        for column, kind in zip(columns, PACKED.values()):
            column = column[order].astype(kind)
            packed.append(pa.array([x.tobytes() for x in np.split(column, starts[1:])], pa.binary()))
        return pa.RecordBatch.from_arrays(packed, names=["bucket", *PACKED])


def _text_parts(texts: list[tuple[int, bytes]], length: int) -> Iterator[tuple[list[int], list[int], np.ndarray, np.ndarray]]:
    """Texts laid end to end, about ``PART_BYTES`` at a time; every string of ``length`` lies in one part."""
    docs, offsets, held, size = [], [], [], 0
    for doc, text in texts:
        for start in range(0, len(text) - length + 1, PART_BYTES):
            part = text[start : start + PART_BYTES + length - 1]
            docs.append(doc)
            offsets.append(start)
            held.append(part)
            size += len(part)
            if size >= PART_BYTES:
                yield docs, offsets, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
                docs, offsets, held, size = [], [], [], 0
    if held:
        yield docs, offsets, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def _suffix_rows(texts: DataFrame, length: int, buckets: Buckets) -> DataFrame:
    def run(batches):
        found, rows = [], 0
        for batch in slices(batches, "text", PART_BYTES):
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
            for docs, offsets, data, limits in _text_parts(pairs, length):
                first, second, low, high = chosen_suffixes(data, limits, length)
                text = np.searchsorted(limits, low, "right") - 1
                shift = np.array(offsets)[text] - limits[text]
                found.append((first, second, np.array(docs)[text], low + shift, high + shift))
                rows += len(low)
                if rows > FOLDED_ROWS:
                    yield buckets.pack(found)
                    found, rows = [], 0
        if found:
            yield buckets.pack(found)

    return texts.where(F.octet_length("text") >= length).mapInArrow(run, SUFFIX)


def _splitters(texts: DataFrame, length: int, buckets: int) -> list[tuple[int, int]]:
    """Borders between buckets, from the suffixes of a sample of about ``SAMPLED_TEXTS`` texts."""
    sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(1, texts.count())), seed=7)
    found = _suffix_rows(sample, length, Buckets(1)).select("first", "second").toArrow()
    first, second = (np.frombuffer(b"".join(c.to_pylist()), "<i8") for c in found.columns)
    order = np.lexsort((second, first))
    places = order[np.arange(1, buckets) * len(order) // buckets] if len(order) else order
    return list(zip(first[places].tolist(), second[places].tolist()))


def _compare_neighbours(suffixes: DataFrame, count: int, whole: bool) -> DataFrame:
    """Sort each bucket of suffixes and compare neighbours.

    ``settled`` rows are stretches whose strings all repeat. Unless the suffixes
    were ``whole`` strings, ``open`` rows are stretches that share the leading
    bytes with a different one, or stand at the border of a bucket.
    """

    def run(batches):
        held = [[] for _ in PACKED]
        for batch in batches:
            for parts, column in zip(held, batch.columns[1:]):
                parts += column.to_pylist()
        if not held[0]:
            return
        columns = [np.frombuffer(b"".join(parts), kind) for parts, kind in zip(held, PACKED.values())]
        order = multikey_order(*columns[:2])
        first, second, doc, low, span, repeated = (x[order] for x in columns)
        high = low + span
        lead, same = np.zeros(len(first), bool), np.zeros(len(first), bool)
        lead[1:] = first[1:] == first[:-1]
        same[1:] = lead[1:] & (second[1:] == second[:-1])
        settled = repeated | _runs(same)
        group = np.cumsum(~lead) - 1
        several = np.bincount(group, ~same) > 1  # different stretches share these leading bytes
        several[[0, -1]] = True  # the bucket next to this one may go on with them
        open_ = several[group] & ~same & (second != 0) & (not whole)
        yield _stretches(doc, low, high, settled, open_)

    return suffixes.repartitionById(count, "bucket").mapInArrow(run, STRETCH)


def _stretches(doc, low, high, settled, open_) -> pa.RecordBatch:
    closed = settled & ~open_
    known = _joined(doc[closed], low[closed], high[closed])
    parts = [doc[open_], low[open_], high[open_], settled[open_], np.ones(open_.sum(), bool)]
    extra = [*known, np.ones(len(known[0]), bool), np.zeros(len(known[0]), bool)]
    return _batch([np.concatenate(x) for x in zip(parts, extra)])


def _gathered(stretches: DataFrame) -> DataFrame:
    """One row per text: its stretches, each once however many rows hold the text, and no more than it has bytes."""
    found = stretches.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set(F.struct("low", "high")).alias("__own"))
    return found.select("__doc", F.col("__own.low").alias("__low"), F.col("__own.high").alias("__high"))


def _whole_strings(joined: DataFrame, length: int, buckets: Buckets) -> DataFrame:
    """Every string in the stretches of each text, by the fingerprints of its two halves."""

    def run(batches):
        found, rows = [], 0
        for batch in slices(batches, "__text", PART_BYTES):
            for doc, text, lows, highs in zip(*(c.to_pylist() for c in batch.columns[-4:])):
                data = np.frombuffer(text.encode(), np.uint8)
                for low, high in zip(lows, highs):
                    prints = Fingerprints(data[low : high + length])
                    half, count = length // 2, high - low + 1
                    place = np.arange(low, high + 1)
                    second = prints.all_of(length - half)[half : half + count]
                    found.append((prints.all_of(half)[:count], second | np.uint64(1), np.full(count, doc), place, place))
                    rows += count
                if rows > FOLDED_ROWS:
                    yield buckets.pack(found)
                    found, rows = [], 0
        if found:
            yield buckets.pack(found)

    return joined.mapInArrow(run, SUFFIX)


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """A cut of UTF-8 text, widened to take all of the characters at its ends."""
    while 0 < start and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def remove_repeats(
    df: DataFrame, text: str = "text", key: str = "doc_id", length: int = 200, keep=None, whole_characters: bool = False
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 and never joined; overlapping places count, and all
    copies go, the first included. Strings are judged on the input, not on what
    is left. Adds ``n_bytes``, ``removed`` (the cut spans, as arrays of start and
    end bytes) and ``kept_text`` (binary, since a cut may fall inside a
    character). With ``whole_characters``, a cut also takes what it would leave of
    a character, so ``kept_text`` is valid UTF-8. A null or shorter text stays whole; null becomes empty bytes.
    Repeated rows count as copies of each other. ``key`` only spreads the rows and
    may hold nulls or repeat.
    """
    scratch_root(df.sparkSession)  # makes sure that there is a checkpoint folder
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    added = [T.StructField("n_bytes", T.LongType(), False), T.StructField("removed", span, False), T.StructField("kept_text", T.BinaryType(), False)]
    kept = [c for c in columns_except(df, [f.name for f in added]) if keep is None or c in keep]
    source = df.select(*[quoted(c) for c in kept], F.xxhash64(quoted(key), quoted(text)).alias("__doc"), quoted(text).alias("__text"))
    texts = source.select(F.col("__doc").alias("doc"), F.col("__text").alias("text"))
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = _suffix_rows(texts, length, Buckets(count, _splitters(texts, length, count)))
    compared = _compare_neighbours(suffixes, count, whole=False).checkpoint()
    # Both joins take the same columns, so Spark moves the texts once.
    strings = _whole_strings(source.join(_gathered(compared.where("open")), "__doc").select(*source.columns, "__low", "__high"), length, Buckets(count))
    repeats = compared.where("settled").union(_compare_neighbours(strings, count, whole=True).where("settled"))
    joined = source.join(_gathered(repeats), "__doc", "left").select(*source.columns, "__low", "__high")
    schema = T.StructType([*source.schema.fields[:-2], *added])

    def run(batches):
        for batch in slices(batches, "__text"):
            *columns, _, data, lows, highs = batch.columns
            sizes, spans, left = [], [], []
            for whole, low, high in zip(data.to_pylist(), lows.to_pylist(), highs.to_pylist()):
                whole = (whole or "").encode()
                cuts, end, rest = [], 0, []
                for a, b in sorted(zip(low or (), high or ())):
                    start, stop = _whole_characters(whole, a, b + length) if whole_characters else (a, b + length)
                    if cuts and start <= cuts[-1]["end"]:
                        cuts[-1]["end"] = max(cuts[-1]["end"], stop)
                    else:
                        cuts.append({"start": start, "end": stop})
                for cut in cuts:
                    rest.append(whole[end : cut["start"]])
                    end = cut["end"]
                sizes.append(len(whole))
                spans.append(cuts)
                left.append(b"".join([*rest, whole[end:]]))
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            arrays = [*columns, pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    return joined.mapInArrow(run, schema)
