"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of paragraph digests, as large as its text
needs. Any two can be compared without their texts: a table folds onto a smaller one, small
tables of both are subtracted, so equal paragraphs cancel out, and the digests that differ are
peeled off cell by cell. If too many differ for the size, larger tables are tried.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import columns_except, quoted, slices

#: Cells in each of the three parts of the smallest table.
SMALLEST = 4
_PARTS = 3
#: A paragraph ends with its line; a long one counts by its sentences.
_BREAK = re.compile(r"\n|(?<=[.!?]) ")
#: Characters of a paragraph that is cut further, at places that its own characters choose, about so far apart.
LONG_PARAGRAPH, CUT_EVERY = 400, 128


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64((0xFF51AFD7ED558CCD + 2 * salt * 0x9E3779B97F4A7C15) % (1 << 64))
    return keys ^ (keys >> np.uint64(29))


def _check(keys: np.ndarray) -> np.ndarray:
    """What tells a cell with a single digest from one with several: 32 bits of another hash."""
    return _mixed(keys, 9) >> np.uint64(32)


def _cut(paragraph: str) -> list[str]:
    """Parts of a long paragraph. Whether it is cut at a place depends on the eight characters before alone."""
    letters = np.frombuffer(paragraph.encode("utf-32-le"), "<u4").astype(np.uint64)
    window = np.zeros(len(letters) - 7, np.uint64)
    for i in range(8):
        window = window * np.uint64(0x9E3779B97F4A7C15) + letters[i : len(letters) - 7 + i]
    places = (np.flatnonzero(_mixed(window, 5) >> np.uint64(40) & np.uint64(CUT_EVERY - 1) == 0) + 8).tolist()
    return [paragraph[a:b] for a, b in zip([0, *places], [*places, None])]


def paragraph_digests(text: str) -> np.ndarray:
    """A digest for each paragraph that holds more than white space; the second of equal ones has another."""
    seen: dict[str, int] = {}
    digests = []
    for paragraph in _BREAK.split(text):
        for part in _cut(paragraph) if len(paragraph) > LONG_PARAGRAPH else [paragraph]:
            if part and not part.isspace():
                seen[part] = count = seen.get(part, -1) + 1
                digests.append(xxhash.xxh64_intdigest(part.encode(), count))
    return np.array(digests, np.uint64)


@dataclass
class Sketches:
    """Tables of many texts side by side: a count, a key sum and a check sum (by exclusive-or) for each cell."""

    counts: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, digests: list[np.ndarray], cells: int) -> Sketches:
        size = len(digests) * _PARTS * cells
        made = cls(np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64))
        if digests:
            text = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
            made.add(text, np.concatenate(digests), np.ones(len(text), np.int64), cells)
        return made

    def add(self, text: np.ndarray, keys: np.ndarray, signs: np.ndarray, cells: int) -> None:
        check = _check(keys)
        for part in range(_PARTS):
            at = (text * _PARTS + part) * cells + (_mixed(keys, part) % np.uint64(cells)).astype(np.int64)
            np.add.at(self.counts, at, signs)
            np.bitwise_xor.at(self.keys, at, keys)
            np.bitwise_xor.at(self.checks, at, check)

    def minus(self, other: Sketches) -> Sketches:
        return Sketches(self.counts - other.counts, self.keys ^ other.keys, self.checks ^ other.checks)

    def peel(self, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts, digests and signs of all that can be peeled off, and which texts came out whole."""
        found: list[tuple[np.ndarray, ...]] = []
        width = _PARTS * cells
        idle, part = 0, 0
        while idle < _PARTS:  # until no part has a cell with a single digest
            pure = np.abs(self.counts.reshape(-1, _PARTS, cells)[:, part]) == 1
            at = np.flatnonzero(pure)
            at = at // cells * width + part * cells + at % cells
            at = at[_check(self.keys[at]) == self.checks[at]]
            text, keys, signs = at // width, self.keys[at], self.counts[at]
            idle = 0 if len(at) else idle + 1
            if len(at):
                found.append((text, keys, signs))
                self.add(text, keys, -signs, cells)
            part = (part + 1) % _PARTS
        clean = ~((self.counts != 0) | (self.keys != 0)).reshape(-1, width).any(axis=1)
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), clean
        return *map(np.concatenate, zip(*found)), clean

    def of_texts(self, places: np.ndarray, cells: int, folded: int | None = None) -> Sketches:
        """The tables of some of the texts, folded to fewer cells if asked for."""
        folded = folded or cells
        own = [x.reshape(-1, _PARTS, cells // folded, folded)[places] for x in (self.counts, self.keys, self.checks)]
        return Sketches(own[0].sum(2).ravel(), *(np.bitwise_xor.reduce(x, axis=2).ravel() for x in own[1:]))

    def printed(self, texts: int) -> list[str]:
        """Each text's table as one string."""
        columns = (self.counts.astype("<i4"), self.keys.astype("<u8"), self.checks.astype("<u4"))
        rows = [c.reshape(texts, -1).view(np.uint8) for c in columns] if texts else []
        return [base64.b64encode(b"".join(x.tobytes() for x in row)).decode() for row in zip(*rows)]


_CELL_BYTES = 16


def _by_text(texts: np.ndarray, keys: np.ndarray, count: int) -> list[np.ndarray]:
    order = np.argsort(texts, kind="stable")
    return np.split(keys[order], np.searchsorted(texts[order], np.arange(1, count)))


def fingerprints(digests: list[np.ndarray]) -> list[str]:
    """A table for each text as a string, large enough for all of the text's digests to be peeled off."""
    found = [""] * len(digests)
    sizes = np.array([max(SMALLEST, 1 << max(0, len(d) - 1).bit_length() >> 1) for d in digests], np.int64)
    while (left := np.flatnonzero(sizes)).size:
        cells = int(sizes[left].min())
        own = left[sizes[left] == cells]
        made = Sketches.of([digests[i] for i in own], cells)
        strings = made.printed(len(own))
        clean = made.peel(cells)[3]
        for i, string in zip(own[clean].tolist(), (s for s, ok in zip(strings, clean) if ok)):
            found[i] = string
        sizes[own] = np.where(clean, 0, 2 * cells)
    return found


class Tables:
    """The tables of a list of fingerprints, grouped by size."""

    def __init__(self, strings: list[str]):
        raw = [base64.b64decode(s) for s in strings]
        self.cells = np.array([len(r) // (_PARTS * _CELL_BYTES) for r in raw], np.int64)
        self.place = np.zeros(len(raw), np.int64)  # of each table among those of its size
        self.groups: dict[int, Sketches] = {}
        self.listed: dict[int, list[np.ndarray]] = {}
        for cells in np.unique(self.cells).tolist():
            own = np.flatnonzero(self.cells == cells)
            self.place[own] = np.arange(len(own))
            data, width = np.frombuffer(b"".join(raw[i] for i in own), np.uint8).reshape(len(own), -1), _PARTS * cells
            columns = np.split(data, [4 * width, 12 * width], axis=1)
            parts = [np.ascontiguousarray(c).view(kind).ravel() for c, kind in zip(columns, ("<i4", "<u8", "<u4"))]
            self.groups[cells] = Sketches(parts[0].astype(np.int64), parts[1].copy(), parts[2].astype(np.uint64))

    def totals(self) -> np.ndarray:
        """How many digests each table holds."""
        found = np.zeros(len(self.cells), np.int64)
        for cells, group in self.groups.items():
            found[self.cells == cells] = group.counts.reshape(-1, _PARTS * cells).sum(1) // _PARTS
        return found

    def sized(self, texts: np.ndarray, cells: int) -> Sketches:
        """The tables of some texts with ``cells`` cells: folded from larger ones, or filled anew from all that smaller ones hold."""
        width = _PARTS * cells
        made = Sketches(*(np.zeros(len(texts) * width, kind) for kind in (np.int64, np.uint64, np.uint64)))
        for size, group in self.groups.items():
            at = np.flatnonzero(self.cells[texts] == size)
            if not len(at):
                continue
            places = self.place[texts[at]]
            if size >= cells:
                part = group.of_texts(places, size, cells)
            else:
                if size not in self.listed:
                    whole = group.of_texts(np.arange(len(group.counts) // (_PARTS * size)), size)
                    found = whole.peel(size)
                    self.listed[size] = _by_text(found[0], found[1], len(whole.counts) // (_PARTS * size))
                part = Sketches.of([self.listed[size][i] for i in places.tolist()], cells)
            for into, new in zip((made.counts, made.keys, made.checks), (part.counts, part.keys, part.checks)):
                into.reshape(-1, width)[at] = new.reshape(-1, width)
        return made


def differing_digests(old: Tables, new: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that only one text of each pair holds: the number of the pair, the digest, and 1 (old) or -1 (new)."""
    found = []
    open_, cells = np.arange(len(old.cells)), SMALLEST
    while len(open_):
        text, keys, signs, clean = old.sized(open_, cells).minus(new.sized(open_, cells)).peel(cells)
        sure = clean[text]
        found.append((open_[text[sure]], keys[sure], signs[sure]))
        open_, cells = open_[~clean], cells * 2
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def likeness(old: list[str], new: list[str]) -> np.ndarray:
    """Share of paragraphs that two texts have in common by their fingerprints, 0 to 1; 1 for two texts without any."""
    tables = Tables(old), Tables(new)
    differing = np.bincount(differing_digests(*tables)[0], minlength=len(old))
    return 1 - differing / np.maximum(1, tables[0].totals() + tables[1].totals())


def with_fingerprints(df: DataFrame, columns: Mapping[str, str], near: Mapping[str, tuple[str, str]] | None = None, keep=None) -> DataFrame:
    """Add fingerprints of text columns (``columns``: new name to text column) and how like some of them are.

    ``near`` names columns for the likeness of two of the fingerprints, from 0 to 1, worked out from these alone.
    Equal texts have equal fingerprints. A null text counts as empty. Every row is kept, repeated rows
    included; an input column named like an added one is replaced. An empty table gives no rows.
    """
    near = near or {}
    added = [*[T.StructField(c, T.StringType(), False) for c in columns], *[T.StructField(c, T.DoubleType(), False) for c in near]]
    kept = [c for c in columns_except(df, [f.name for f in added]) if keep is None or c in keep]
    texts = [F.coalesce(quoted(c), F.lit("")).alias(f"__text{i}") for i, c in enumerate(columns.values())]
    source = df.select(*[quoted(c) for c in kept], *texts)
    schema = T.StructType([*source.schema.fields[: len(kept)], *added])

    def run(batches):
        for batch in slices(batches, "__text0"):
            made = {
                name: fingerprints([paragraph_digests(t) for t in column.to_pylist()])
                for name, column in zip(columns, batch.columns[len(kept) :])
            }
            like = [pa.array(likeness(made[a], made[b]), pa.float64()) for a, b in near.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, made.values()), *like], names=schema.fieldNames())

    return source.mapInArrow(run, schema)
