"""Packing documents into fixed windows of tokens by the sum-of-squares rule.

A window is partially filled to some level. The rule places each document where
the sum over all levels of (number of windows at that level) squared ends up
lowest. So no level gathers many windows, and for each gap a document of the
right length tends to come along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .text_batches import columns_except, quoted, slices

#: Windows open at once in one task; beyond it they are topped up and closed, which bounds memory.
OPEN_WINDOWS = 4096

PIECE = T.StructType(
    [
        T.StructField("start", T.LongType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("doc_tokens", T.LongType(), False),
        T.StructField("sequence_id", T.LongType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("ids", T.BinaryType(), False),
    ]
)


class WindowPacker:
    """Packs token buffers into windows of ``size`` tokens.

    ``add`` and ``close`` yield finished windows: lists of pieces
    ``(key, start, ids, doc_tokens)`` that lie one after the other.
    """

    def __init__(self, size: int):
        if size < 1:
            raise ValueError("a window holds at least one token")
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # how many open windows are filled to each level
        self.windows: dict[int, list[list]] = {}  # the open windows themselves, by level
        self.open = 0

    def _best_level(self, length: int) -> int:
        """The level to put a document on; 0 opens a window. Ties go to the fullest window."""
        count, size = self.levels, self.size
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (count[h + length] - count[h]) + 2; a full or an empty window counts nothing.
        target = count[length : size + 1]
        change = 2 * (target - count[: size + 1 - length]) + 2
        change[0] = 2 * target[0] + 1
        change[-1] = 1 - 2 * count[size - length] if length < size else 0
        change[1:][count[1 : size + 1 - length] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, key, ids: np.ndarray) -> Iterator[list]:
        total, whole = len(ids), len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(key, start, ids[start : start + self.size], total)]
        if whole == total:
            return
        piece, length = (key, whole, ids[whole:], total), total - whole
        level = self._best_level(length)
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        if level + length == self.size:
            yield window
            return
        self.windows.setdefault(level + length, []).append(window)
        self.levels[level + length] += 1
        self.open += 1
        if self.open > OPEN_WINDOWS:
            yield from self.close()

    def close(self) -> Iterator[list]:
        """Top up the fullest windows with cut pieces of the emptiest, until none is open.

        What is left at the end fills windows whose lengths are powers of two,
        which need no padding.
        """
        rest = [w for level in sorted(self.windows) for w in self.windows[level]]
        self.windows, self.open = {}, 0
        self.levels[:] = 0
        low, spare = 0, []
        for high in range(len(rest) - 1, -1, -1):
            if high < low:
                break
            window, room = rest[high], self.size - sum(len(p[2]) for p in rest[high])
            while room and (spare or low < high):
                if not spare:
                    spare, low = rest[low], low + 1
                key, start, ids, total = spare.pop()
                window.append((key, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((key, start + room, ids[room:], total))
                room -= len(window[-1][2])
            if room:
                spare = window
                break
            yield window
        left = sum(len(p[2]) for p in spare)
        while left:
            room = 1 << (left.bit_length() - 1)
            left, window = left - room, []
            while room:
                key, start, ids, total = spare.pop()
                window.append((key, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((key, start + room, ids[room:], total))
                room -= len(window[-1][2])
            yield window


def pack_texts(df: DataFrame, encode, size: int = 2048, text: str = "text", end_id: int = 1, keep=None) -> DataFrame:
    """Pack all texts, each followed by ``end_id``, into sequences of at most ``size`` tokens.

    ``encode`` is called in the tasks and returns a function from a list of texts
    to packed little-endian unsigned 32-bit ids. Each task packs its own input
    partition without a shuffle, so its result is the same when it runs again.

    One row comes back per piece: the kept input columns, ``start`` (the
    document's tokens before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence, without gaps from 0) and
    ``ids`` (packed as above). Documents are cut only if they are longer than a
    sequence or serve to top up windows left open. A null or empty text is one
    ``end_id``. Repeated rows are packed each by itself. An empty table gives no
    rows.
    """
    kept = [c for c in columns_except(df, PIECE.fieldNames()) if keep is None or c in keep]
    source = df.select(*[quoted(c) for c in kept], quoted(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *PIECE.fields])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        to_ids, packer = encode(), WindowPacker(size)
        sequence = TaskContext.get().partitionId() << 33  # room for 8 billion sequences in a task
        done: list[tuple] = []

        def rows():
            keys = pa.Table.from_batches([p[0][0] for p in done]) if kept else None
            keys = keys.combine_chunks().to_batches()[0].columns if kept else []
            columns = [pa.array([p[i] for p in done], pa.int64()) for i in range(1, 6)]
            ids = pa.array([p[6] for p in done], pa.binary())
            return pa.RecordBatch.from_arrays([*keys, *columns, ids], names=schema.fieldNames())

        def place(windows):
            nonlocal sequence
            for window in windows:
                offset = 0
                for key, start, ids, total in window:
                    done.append(((key,), start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1

        for part in slices(batches, "__text"):
            texts = part.column(part.num_columns - 1).to_pylist()
            keys = part.select(range(len(kept))) if kept else None
            for i, ids in enumerate(to_ids(["" if t is None else t for t in texts])):
                place(packer.add(keys.slice(i, 1) if kept else None, np.frombuffer(ids + end, "<u4")))
            if done:
                yield rows()
                done.clear()
        place(packer.close())
        if done:
            yield rows()

    return source.mapInArrow(run, schema)
