"""Token ids of whole texts by public tokenizer files, fast on repeated words.

No token joins two words. So a text is cut into words or chunks of them, each
process remembers the ids of those it has met, and only new ones are encoded.
The ids equal those of the tokenizer's library over the whole text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections import defaultdict
from itertools import chain, islice

import numpy as np

#: Different chunks, and pieces of them, remembered by each Python worker; twice as many at most.
REMEMBERED_CHUNKS, REMEMBERED_PIECES = 150_000, 150_000
#: Different words remembered with their ids by each Python worker.
REMEMBERED_WORDS = 600_000

_CUT = re.compile(r" (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies print for each byte: itself if visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def chunks(text: str) -> list[str]:
    """Cut a text before each space followed by a visible character; the space itself is left out."""
    return _CUT.split(text)


class Recent(dict):
    """Results of ``work`` for recently used keys: those of about the last ``size`` new ones, and as many before."""

    def __init__(self, work, size: int):
        super().__init__()
        self.work, self.size, self.older = work, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        self.remember({key: value})
        return value

    def recall(self, keys) -> dict:
        """Those of ``keys`` that are remembered, with their results."""
        found = {k: self[k] for k in keys if k in self}
        if self.older:
            again = {k: self.older[k] for k in keys if k in self.older and k not in found}
            self.remember(again)
            found |= again
        return found

    def remember(self, results: dict) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self.update(results)


class ChunkEncoder:
    """Ids of whole texts, joined from those of remembered chunks. What is new in a list of texts is encoded together.

    ``cut`` splits a chunk into pieces whose ids do not depend on each other (letters alone are one piece), and
    ``encode_pieces`` returns the packed ids of each of a list of pieces.
    """

    def __init__(self, cut, encode_pieces):
        self.cut, self.encode_pieces = cut, encode_pieces
        self.known = Recent(None, REMEMBERED_CHUNKS)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        parts = [chunks(t) for t in texts]
        distinct = set().union(*(p[1:] for p in parts))
        found = self.known.recall(distinct)
        words, others = [], {}
        for chunk in distinct - found.keys():
            if chunk.isalpha():
                words.append(chunk)
            else:
                others[chunk] = self.cut(" " + chunk)
        firsts = [self.cut(p[0]) for p in parts]
        pieces = list(set().union(map(" ".__add__, words), *others.values(), *firsts))
        ids = dict(zip(pieces, self.encode_pieces(pieces)))
        new = {c: ids[" " + c] for c in words} | {c: b"".join([ids[p] for p in own]) for c, own in others.items()}
        self.known.remember(new)
        found |= new
        return [b"".join([*map(ids.__getitem__, first), *map(found.__getitem__, p[1:])]) for first, p in zip(firsts, parts)]


class RankEncoder:
    """Ids of whole texts by a table of merge ranks, special strings included."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, special: dict[str, int] | None = None):
        import tiktoken

        made = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special or {})
        self.library, self.pattern, self.special = made("texts", pattern), pattern, special or {}
        self.single = made("pieces", r"(?s).+")  # takes what it gets as one piece

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.library.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # the library's own splitting gives up on very long white space
            return np.concatenate([np.empty(0, np.uint32), *self._piecewise(text)])

    def _piecewise(self, text: str):
        import regex

        split = regex.compile(self.pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for part in parts:
            if part in self.special:
                yield [self.special[part]]
            else:
                yield from (self.single.encode_to_numpy(p, disallowed_special=()) for p in split.findall(part))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed little-endian unsigned 32-bit ids of each text."""
        return [self.ids(t).astype("<u4").tobytes() for t in texts]


#: Characters below this one are told apart here just as by the tokenizer library.
_LATEST = 0x590
_LATER = re.compile(f"[^\0-{chr(_LATEST - 1)}]")


def _character_class(kinds: str) -> str:
    """What stands between the brackets of a pattern for the Unicode categories that start with ``kinds``."""
    return "".join(f"\\u{i:04x}" for i in range(_LATEST) if unicodedata.category(chr(i))[0] in kinds)


class TextEncoder:
    """Ids of whole texts by a tokenizer file, packed as little-endian unsigned integers of ``dtype``.

    Where the tokenizer works word by word (its words end in ``</w>``), a text is cut into words here,
    and the library gets words that are new to this process, all in one text. Texts that hold letters
    or strings of special treatment go through the library as a whole, as do all texts of other tokenizers.
    """

    def __init__(self, path: str, dtype: str = "<u4"):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.library, self.dtype = Tokenizer.from_file(path), np.dtype(dtype)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.split = self._word_pattern(spec)
        if self.split:
            self.words = Tokenizer(self.library.model)
            self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
            ids = spec["model"]["vocab"]
            self.ends = np.zeros(max(ids.values()) + 1, bool)
            self.ends[[i for token, i in ids.items() if token.endswith("</w>")]] = True
            self.letters = {b: c for c, b in byte_letters().items()} | {ord(" "): " "}
            self._forget()

    def _word_pattern(self, spec: dict) -> re.Pattern | None:
        """The tokenizer's own pattern for words, if it lowers the text, cuts it into words and spells these in bytes."""
        steps = [s.get("type") for s in (spec["normalizer"] or {}).get("normalizers", [])]
        parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in parts] != ["Split", "ByteLevel"] or spec["model"].get("end_of_word_suffix") != "</w>":
            return None
        space = "".join(f"\\u{i:04x}" for i in range(_LATEST) if chr(i).isspace() and not 0x1C <= i <= 0x1F)
        classes = {r"\p{L}": _character_class("L"), r"\p{N}": _character_class("N"), r"\s": space}
        pattern = parts[0]["pattern"]["Regex"]
        for name, members in classes.items():
            pattern = pattern.replace(name, members)
        return re.compile(pattern)

    def _forget(self) -> None:
        self.known = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids, self.bounds = np.empty(0, self.dtype), np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the words met for the first time, all at once."""
        new = " ".join(islice(self.known, len(self.bounds) - 1, None))
        if new:
            ids = np.array(self.words.encode(new.encode().decode("latin-1").translate(self.letters), add_special_tokens=False).ids)
            self.bounds = np.append(self.bounds, len(self.ids) + 1 + np.flatnonzero(self.ends[ids]))
            self.ids = np.append(self.ids, ids.astype(self.dtype))

    def _lowered(self, text: str) -> str | None:
        """The text as the tokenizer sees it; None if only the library can tell."""
        # The capital sigma is lowered by its place in the word here, but not there.
        if self.split is None or "<|" in text or "\u03a3" in text:
            return None
        text = unicodedata.normalize("NFC", text).lower()
        return text if text.isascii() or not _LATER.search(text) else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        lowered = list(map(self._lowered, texts))
        whole = [i for i, t in enumerate(lowered) if t is None]
        found = dict(zip(whole, self.library.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)))
        ids = [np.array(found[i].ids, self.dtype).tobytes() if i in found else b"" for i in range(len(texts))]
        others = [i for i in range(len(texts)) if i not in found]
        if others:
            if len(self.known) > REMEMBERED_WORDS:
                self._forget()
            words = [self.split.findall(lowered[i]) for i in others]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
            self._learn()
            lengths = self.bounds[codes + 1] - self.bounds[codes]
            ends = np.cumsum(lengths)
            at = np.repeat(self.bounds[codes] - ends + lengths, lengths)
            at += np.arange(len(at))
            packed, width = self.ids[at].tobytes(), self.dtype.itemsize
            borders = (np.append(0, ends)[np.append(0, np.cumsum(sizes))] * width).tolist()
            for i, start, end in zip(others, borders, borders[1:]):
                ids[i] = packed[start:end]
        return ids


@functools.lru_cache(maxsize=4)
def text_encoder(path: str, dtype: str = "<u4") -> TextEncoder:
    """The encoder of this Python process for one tokenizer file."""
    return TextEncoder(path, dtype)
