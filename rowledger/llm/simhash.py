"""SimHash near-duplicates: fingerprints of word shingles, compared exactly in tiles.

Two fingerprints within ``radius`` bits agree wholly on all but ``radius`` of
any equal blocks of their bits. So each is sent to one bucket for every choice
of the agreeing blocks, and only fingerprints of one bucket are compared: in
tiles, by exclusive-or and bit counts, leaving out tile pairs whose own bit
counts lie too far apart. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .shards import kept_table
from .text_batches import map_texts, quoted

TILE = 1024


def fingerprint(text: str, words: int = 3) -> int:
    """64 bits, each 1 if set in over half of the hashes of the text's shingles.

    A-Z are lower-cased. Words are runs without ASCII white space; a text of fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42))), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        block = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(df: DataFrame, text: str = "text", words: int = 3, column: str = "simhash", keep=None) -> DataFrame:
    """Add the fingerprint of each whole text as a signed 64-bit integer."""
    added = T.StructType([T.StructField(column, T.LongType(), False)])

    def run(texts):
        return [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

    return map_texts(df, text, added, run, keep)


def close_pairs(values: np.ndarray, radius: int, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``radius`` bits, tile by tile."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(np.int64)
    for i in range(0, len(values), tile):
        rows = values[i : i + tile, None]
        for j in range(i, len(values), tile):
            if counts[j] - counts[min(i + tile, len(values)) - 1] > radius:
                break  # later tiles have still more bits set
            near = np.bitwise_count(rows ^ values[None, j : j + tile]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(a):
                yield order[a + i], order[b + j]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all close pairs do, at most one for each."""
    root = np.arange(len(values))
    links = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for left, right in close_pairs(values, radius):
        apart = root[left] != root[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            ra, rb = find(a), find(b)
            if ra != rb:
                root[max(ra, rb)] = min(ra, rb)
                links.append((a, b))
    return links


def link_fingerprints(distinct: DataFrame, radius: int = 2, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``simhash`` within ``radius`` bits.

    A bucket fixes all blocks but ``radius``, so it holds at most two to the
    power of the bits left free (22 of 64 by default): its size is bounded
    whatever the table holds.
    """
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:]) if a in kept) for kept in combinations(bounds[:-1], blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    buckets = distinct.select("simhash", F.explode(keys).alias("key")).select("key.*", "simhash")

    def run(batches):
        held, last = [], None
        for batch in batches:
            choice, bits, values = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((np.diff(choice) != 0) | (np.diff(bits) != 0)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(values))
            several = ends - starts > 1
            several[[0, -1]] = True  # these may go on in the batch before or after
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                key = choice[start], bits[start]
                if key != last and held:
                    yield from found(held)
                    held = []
                last = key
                held.append(values[start:end])
        if held:
            yield from found(held)

    def found(held):
        values = np.concatenate(held) if len(held) > 1 else held[0]
        if len(values) > 1 and (links := spanning_links(values.view(np.uint64), radius)):
            a, b = (pa.array(values[list(x)]) for x in zip(*links))
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    sorted_buckets = buckets.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    return sorted_buckets.mapInArrow(run, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` of each row.

    Texts whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest key that links lead to, the row's own
    included. Texts without words (null, empty) share fingerprint 0. Null keys
    are left out of the smallest key; it is null only where all are. Repeated
    rows come back as often as they go in. An empty table gives no rows.
    """
    prints = kept_table(with_fingerprints(df, text, words, keep=[key]).select(quoted(key).alias("key"), "simhash"), "simhash")
    groups = prints.groupBy("simhash").agg(F.min("key").alias("least")).checkpoint()
    roots = connected_components(link_fingerprints(groups, radius)).withColumnRenamed("node", "simhash")
    joined = groups.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = joined.select("simhash", "root").join(least, "root").select("simhash", "component_id")
    return prints.join(classes, "simhash").select(F.col("key").alias(key), "simhash", "component_id")
