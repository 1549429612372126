"""Byte-level BPE encoding and decoding by a table of merge ranks.

Every match of the split pattern is merged on its own: a segment tree over its
byte positions holds the rank of each live pair, so the leftmost pair of lowest
rank is at the root, and one merge costs three updates of logarithmic length.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import columns_except, int_lists, map_texts, quoted
from .tokenizer_files import ChunkEncoder, RankEncoder

#: Split pattern of the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces merged in step at most and at least, and the most bytes of each; others are merged one by one.
MERGED_IN_STEP, FEWEST_IN_STEP, WIDEST_IN_STEP = 4096, 64, 64

#: Ids decoded at once; a longer text comes alone, in full.
DECODED_IDS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (also their ids) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of one piece, always the leftmost pair of lowest rank first."""
    n = len(piece)
    width = 1 << max(n - 1, 1).bit_length()
    none = 1 << 62
    after = list(range(1, n + 1))  # where the symbol that starts at a position ends
    before = list(range(-1, n - 1))  # where the symbol to its left starts
    rank = ranks.get
    tree = [none] * (2 * width)
    for i in range(n - 1):
        found = rank(piece[i : i + 2])
        if found is not None:
            tree[width + i] = found * width + i  # the lowest value is the leftmost of the lowest rank
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(i: int, value: int) -> None:
        node = width + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair(i: int) -> int:
        middle = after[i]
        found = rank(piece[i : after[middle]]) if middle < n else None
        return none if found is None else found * width + i

    while (best := tree[1]) < none:
        i = best % width
        joined = after[i]
        after[i] = end = after[joined]
        if end < n:
            before[end] = i
        update(joined, none)
        update(i, pair(i))
        if i:
            update(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairMerger:
    """The merging of :func:`merge_piece` for many short pieces in step, one row of arrays for each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.stop = ranks, max(ranks.values(), default=0) + 1  # an id that pairs with nothing
        pairs = {
            ranks[token[:i]] * (self.stop + 1) + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array([*sorted(pairs), 1 << 62])
        self.found = np.array([*(pairs[k] for k in self.keys[:-1].tolist()), 0])
        self.bytes = np.array([ranks.get(bytes([b]), self.stop) for b in range(256)])

    def _pair(self, left: np.ndarray, right: np.ndarray, none: int) -> np.ndarray:
        """Ranks of pairs of ids, ``none`` where they do not merge."""
        key = left * (self.stop + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.found[at], none)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as packed little-endian 32-bit integers."""
        merged: list[bytes] = [b""] * len(pieces)
        widths: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                merged[k] = whole.to_bytes(4, "little")
            else:
                widths.setdefault(1 << max(len(piece) - 1, 1).bit_length(), []).append(k)
        for width, places in widths.items():
            for start in range(0, len(places), MERGED_IN_STEP):
                block = places[start : start + MERGED_IN_STEP]
                own = [pieces[k] for k in block]
                if width > WIDEST_IN_STEP or len(block) < FEWEST_IN_STEP:
                    ids = (np.array(merge_piece(p, self.ranks), "<i4").tobytes() for p in own)
                else:
                    ids = self._merge_in_step(own, width)
                for k, packed in zip(block, ids):
                    merged[k] = packed
        return merged

    def _merge_in_step(self, pieces: list[bytes], width: int) -> list[bytes]:
        count, row, none = len(pieces), width + 2, 1 << 40
        sizes = np.fromiter(map(len, pieces), np.int64, count)
        letters = np.frombuffer(b"".join(p.ljust(row, b"\0") for p in pieces), np.uint8).reshape(count, row)
        place = np.arange(row)
        live = place < sizes[:, None]
        ids = np.where(live, self.bytes[letters], self.stop)
        after = np.tile(np.minimum(place + 1, row - 1), (count, 1)).ravel()
        before = np.tile(np.maximum(place - 1, 0), (count, 1)).ravel()
        tree = np.empty((count, 2 * width), np.int64)
        tree[:, width:] = self._pair(ids[:, :width], ids[:, 1 : width + 1], none) * width + place[:width]
        for low in (1 << k for k in range(width.bit_length() - 2, -1, -1)):
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        live, ids, tree = live.ravel(), ids.ravel(), tree.ravel()
        rows = np.arange(count)
        while True:
            best = tree[rows * (2 * width) + 1]
            rows, best = rows[best < none * width], best[best < none * width]
            if not len(rows):
                break
            at, i = rows * row, best % width
            joined = after[at + i]
            end = after[at + joined]
            after[at + i], before[at + end] = end, i
            ids[at + i], live[at + joined] = best // width, False
            left = before[at + i]  # the piece's first symbol is its own left neighbour
            changed = np.stack([i, left])
            leaf = self._pair(ids[at + changed], ids[at + after[at + changed]], none) * width + changed
            node = rows * (2 * width) + width
            tree[node + joined] = none * width
            tree[node + changed] = leaf
            base, node = rows * (2 * width), width + np.stack([i, left, joined])
            while node[0, 0] > 1:
                node >>= 1
                tree[base + node] = np.minimum(tree[base + 2 * node], tree[base + 2 * node + 1])
        lengths = np.cumsum(live.reshape(count, row).sum(1)) * 4
        packed = ids[live].astype("<i4").tobytes()
        return [packed[a:b] for a, b in zip([0, *lengths.tolist()], lengths.tolist())]


class ByteEncoder(ChunkEncoder):
    """Encodes texts by a rank table, into packed little-endian 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        merger = PairMerger(ranks)
        super().__init__(split.findall, lambda pieces: merger.merge([p.encode() for p in pieces]))
        tokens = {rank: token for token, rank in ranks.items()}
        known = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.letters = np.frombuffer(b"".join(known), np.uint8)
        self.sizes = np.array([len(t) for t in known], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and where in them each id ends."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.places[ids] - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.letters[at], ends


@functools.lru_cache(maxsize=2)
def byte_encoder(ranks_path: str) -> ByteEncoder:
    """The encoder of this Python process for one rank file."""
    return ByteEncoder(read_ranks(ranks_path))


@functools.lru_cache(maxsize=2)
def rank_encoder(ranks_path: str, *special: str) -> RankEncoder:
    """A library's encoder by the same ranks for this Python process; ``special`` strings take the ids after the ranks."""
    ranks = read_ranks(ranks_path)
    return RankEncoder(ranks, SPLIT_PATTERN, {s: max(ranks.values()) + 1 + i for i, s in enumerate(special)})


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", keep=None) -> DataFrame:
    """Add ``ids`` (array of int): the token ids of each whole text, special strings as plain text.

    A null or empty text gives an empty array. Every row is kept, repeated rows
    included; an input column named like ``ids`` is replaced.
    """
    added = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType()), False)])

    def run(texts):
        encode = byte_encoder(ranks_path).encode
        return [int_lists(encode(texts))]

    return map_texts(df, text, added, run, keep)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that each row's token ids stand for.

    A null array gives empty bytes. An unknown id fails the job.
    """
    kept = columns_except(df, [decoded])
    source = df.select(*[quoted(c) for c in kept], quoted(ids).alias("__ids"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(decoded, T.BinaryType(), False)])

    def run(batches):
        decode = byte_encoder(ranks_path).decode
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            starts, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
            block = (starts[1:] - starts[0]) // DECODED_IDS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lists)]
            for first, last in zip(cuts, cuts[1:]):
                data, ends = decode(values[starts[first] : starts[last]])
                limits = np.append(0, ends)[starts[first : last + 1] - starts[first]].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(limits), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], texts], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def digest_of_ids(ids) -> F.Column:
    """Lower-case SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)
