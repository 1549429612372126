"""Exact token counts at every prefix of a text, by dynamic programming.

The encoding of ``piece[:i]`` ends in exactly one token, and what lies before it
is the encoding of the shorter prefix. That last token is the one that BPE would
leave beside the last token of the shorter prefix. So one pass over a piece gives
the count at each of its prefixes, and from the table of a text any truncation or
budget question is answered without encoding again.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import SPLIT_PATTERN, merge_piece
from .text_batches import int_lists, map_texts
from .tokenizer_files import REMEMBERED_PIECES, Recent, byte_letters, chunks

_CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
_SPACE = regex.compile(r"\p{White_Space}+")
#: Chunks with special strings, contractions, or white space next to each other or at the end.
_ODD = regex.compile(r"<\||'(?:s|t|re|ve|m|ll|d)|\p{White_Space}(?:\p{White_Space}|\Z)")
#: Chunks remembered with the counts of their prefixes, and pairs of tokens that were tried next to each other.
REMEMBERED_COUNTS, REMEMBERED_PAIRS = 500_000, 600_000
#: Bytes of the longest pieces that are counted side by side, and how many of them at once.
WIDEST_TOGETHER, COUNTED_TOGETHER = 48, 1 << 15


class PrefixCounter:
    """Token counts of all prefixes under a byte-level BPE tokenizer file (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = [t["content"] for t in spec.get("added_tokens", [])]
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        spelled = lambda token: bytes(letters[c] for c in token)
        merges = [tuple(map(spelled, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        #: The two tokens that each token is merged from, and the order of the merges.
        self.halves = {left + right: (left, right) for left, right in reversed(merges)}
        self.merges = {pair: i for i, pair in enumerate(merges)}
        self.longest = max(map(len, self.ranks))
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.later = Recent(lambda chunk: self._chunk(" " + chunk, 2), REMEMBERED_COUNTS)
        self.pieces = Recent(self._piece_counts, REMEMBERED_PIECES)
        self.follows = Recent(self._follows, REMEMBERED_PIECES)
        #: The same for a pair of numbers of ``tokens``, packed into one.
        self.tokens = [b"", *self.ranks]
        self.follows_packed = Recent(lambda pair: self._follows((self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF])), REMEMBERED_PAIRS)
        self._spell_tree()

    def _spell_tree(self) -> None:
        """A tree over the bytes of all tokens: the node after each node and byte, and the token that ends there."""
        nodes = {b"": 0}
        for token in self.ranks:
            for i in range(1, len(token) + 1):
                nodes.setdefault(token[:i], len(nodes))
        steps = sorted((nodes[part[:-1]] * 256 + part[-1], node) for part, node in nodes.items() if part)
        self.steps, self.nodes = (np.array([*x, end]) for x, end in zip(zip(*steps), (1 << 62, 0)))
        self.ends = np.zeros(len(nodes), np.int64)
        self.ends[[nodes[t] for t in self.ranks]] = np.arange(1, len(self.tokens))

    def _follows(self, pair: tuple[bytes, bytes]) -> bool:
        return self._stay_apart(*pair) if pair[0] else self._is_whole(pair[1])

    def _is_whole(self, token: bytes) -> bool:
        """Whether BPE over the token's own bytes gives the token."""
        return merge_piece(token, self.ranks) == [self.ranks[token]]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE over ``left + right`` never merges across the border between them.

        The merges that made both tokens are undone, latest first. At each step
        the tokens at the border must not have merged before the step undone.
        """
        merges, halves = self.merges, self.halves
        if (left, right) in merges:
            return False
        never = len(merges)
        while True:
            made_left = merges[halves[left]] if left in halves else -1
            made_right = merges[halves[right]] if right in halves else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_right >= made_left:  # of equal merges the leftmost comes first
                right = halves[right][0]
                if merges.get((left, right), never) <= made_right:
                    return False
            else:
                left = halves[left][1]
                if merges.get((left, right), never) < made_left:
                    return False

    def _byte_counts(self, piece: bytes) -> list[int]:
        """Tokens of ``piece[:i]`` for each i from 0, if it is split as one piece."""
        ranks, follows, counts, last = self.ranks, self.follows, [0], [b""]
        for end in range(1, len(piece) + 1):
            # Just one token can come last. Most often it is the one before, grown by a byte.
            grown = end - 1 - len(last[-1])
            for start in (grown, *range(end - 1, max(0, end - self.longest) - 1, -1)):
                token = piece[start:end]
                if token in ranks and follows[last[start], token]:
                    break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def _counts_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens after each character of many short pieces, one piece after the other, and the characters of each."""
        width, sizes = max(map(len, pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        row, start = np.nonzero(np.arange(width) < sizes[:, None])
        node, found = np.zeros(len(row), np.int64), []
        for end in range(1, min(width, self.longest) + 1):  # all tokens that start at each place
            inside = start + end <= sizes[row]
            row, start, node = row[inside], start[inside], node[inside]
            step = node * 256 + letters[row, start + end - 1]
            at = np.searchsorted(self.steps, step)
            known = self.steps[at] == step
            row, start, node = row[known], start[known], self.nodes[at[known]]
            token = self.ends[node]
            hit = token > 0
            found.append((start[hit] + end, start[hit], row[hit], token[hit]))
        ends, starts, rows, tokens = map(np.concatenate, zip(*found))
        order = np.argsort(ends, kind="stable")
        borders = np.searchsorted(ends[order], np.arange(1, width + 2)).tolist()
        counts, last = (np.zeros((len(pieces), width + 1), np.int64) for _ in range(2))
        for end, (low, high) in enumerate(zip(borders, borders[1:]), 1):
            own = order[low:high]
            row, start, token = rows[own], starts[own], tokens[own]
            pairs, place = np.unique(last[row, start] << 32 | token, return_inverse=True)
            fits = np.fromiter(map(self.follows_packed.__getitem__, pairs.tolist()), bool, len(pairs))[place]
            row, start = row[fits], start[fits]
            last[row, end], counts[row, end] = token[fits], counts[row, start] + 1
        # Between the bytes of a character there is no prefix to count.
        whole = np.arange(1, width + 1) <= sizes[:, None]
        whole[:, :-1] &= (letters[:, 1:] & 0xC0) != 0x80
        return counts[:, 1:][whole], whole.sum(1)

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """The :meth:`table` of each text, faster: what is new in the texts is counted side by side."""
        parts = list(map(chunks, texts))
        self._learn(set().union(*(p[1:] for p in parts)))
        return list(map(self._table, parts))

    def _learn(self, new: set[str]) -> None:
        """Count the chunks that are new; odd ones are left for :meth:`table` to count one by one."""
        new -= self.later.recall(new).keys()
        new = [c for c in new if not _ODD.search(c)]
        found = [self.split.findall(" " + c) for c in new]
        places = {p: i for i, p in enumerate(sorted({p for own in found for p in own if len(p.encode()) <= WIDEST_TOGETHER}, key=len))}
        pieces = list(places)
        blocks = [self._counts_together([p.encode() for p in pieces[i : i + COUNTED_TOGETHER]]) for i in range(0, len(pieces), COUNTED_TOGETHER)]
        kept = [(c, own) for c, own in zip(new, found) if all(p in places for p in own)]
        if not kept:
            return
        counts, sizes = map(np.concatenate, zip(*blocks))
        starts = np.cumsum(sizes) - sizes
        number = np.fromiter((len(own) for _, own in kept), np.int64, len(kept))
        own = np.fromiter((places[p] for _, parts in kept for p in parts), np.int64, number.sum())
        ends = np.cumsum(sizes[own])
        values = counts[np.repeat(starts[own] - ends + sizes[own], sizes[own]) + np.arange(ends[-1])]
        totals = np.cumsum(values[ends - 1])  # tokens of all pieces up to each
        first = np.cumsum(number) - number
        before = totals - values[ends - 1] - np.repeat(totals[first] - values[ends[first] - 1], number)
        values = (values + np.repeat(before, sizes[own])).astype("<i4")
        # The count after the space in front is known; in its place comes that after a further space at the end.
        lasts = ends[np.cumsum(number) - 1]
        begins = np.append(0, lasts[:-1])
        spaced = values[lasts - 1] + 1
        values = np.append(values[1:], 0)
        values[lasts - 1] = spaced
        data = values.astype("<i4").tobytes()
        self.later.remember({c: data[4 * i : 4 * j] for (c, _), i, j in zip(kept, begins.tolist(), lasts.tolist())})

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of one match of the split pattern, from one character on."""
        if _CONTRACTION.fullmatch(piece):  # cut short, it is a quote sign and a word
            word = self._piece_counts(piece[1:])
            return [1, *[1 + n for n in word[:-1]], self._byte_counts(piece.encode())[-1]]
        counts = self._byte_counts(piece.encode())
        if piece.isascii():
            return counts[1:]
        return [counts[i] for i in np.cumsum([len(c.encode()) for c in piece]).tolist()]

    def _plain(self, text: str) -> list[int]:
        """Tokens of each prefix of a text without special strings."""
        counts, total, before = [0], 0, ""
        for piece in self.split.findall(text):
            own = self.pieces[piece]
            if before and _SPACE.match(piece[0]) and _SPACE.fullmatch(before):
                # Cut after its first sign, white space joins the white space before it.
                joined = counts[-1 - len(before)] + self._piece_counts(before + piece[0])[-1]
                counts += [joined, *[total + n for n in own[1:]]]
            else:
                counts += [total + n for n in own]
            total += own[-1]
            before = piece
        return counts

    def count(self, text: str) -> int:
        """Tokens of a whole text, special strings counted as one."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self.pieces[p][-1] for part in parts for p in self.split.findall(part))

    def _chunk(self, text: str, skip: int) -> bytes:
        """Counts of ``text[:i]`` for i from ``skip``, then that of the text followed by a space."""
        if self.special and self.special.search(text):
            counts = [self.count(text[:i]) for i in range(len(text) + 1)]
        else:
            counts = self._plain(text)
        spaced = self.count(text + " ") if text[-1:].isspace() else counts[-1] + 1
        return np.array([*counts[skip:], spaced], "<i4").tobytes()

    def table(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for every i from 0 to its length."""
        return self._table(chunks(text))

    def _table(self, text: list[str]) -> np.ndarray:
        start, *rest = text
        parts = [self._chunk(start, 0), *map(self.later.__getitem__, rest)]
        counts = np.frombuffer(b"".join(parts), "<i4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        totals = counts[np.cumsum(sizes) - 2]
        return (counts + np.repeat(np.cumsum(totals) - totals, sizes))[:-1].astype("<i4")


@functools.lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of this Python process for one tokenizer file."""
    return PrefixCounter(path)


def prefix_token_counts(df: DataFrame, tokenizer: str, text: str = "text", counts: str = "prefix_tokens", keep=None) -> DataFrame:
    """Add ``counts`` (array of int): the tokens of the text's first 0, 1, 2, ... code points.

    A null or empty text gives ``[0]``. Special strings count as one token, as by
    the library's default. Every row is kept, repeated rows included.
    """
    added = T.StructType([T.StructField(counts, T.ArrayType(T.IntegerType()), False)])

    def run(texts):
        return [int_lists([table.tobytes() for table in prefix_counter(tokenizer).tables(texts)])]

    return map_texts(df, text, added, run, keep)


def total_tokens(counts) -> F.Column:
    """Tokens of the whole text, from its table."""
    return F.element_at(counts, -1)


def characters_within(counts, budget: int) -> F.Column:
    """The longest prefix, in code points, that has at most ``budget`` tokens."""
    fits = F.array_position(F.transform(F.reverse(counts), lambda n: n <= budget), True)
    return F.size(counts) - fits
