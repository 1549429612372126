"""Token alignment against a plain version that compares all tokens of a text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rowledger.llm import token_alignment
from rowledger.llm.tokenizer_files import byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Made up for the tests: odd white space, special strings, several scripts, long runs.
TEXTS = [
    None, "", " ", "a", "Hello world, hello!", "two  spaces ", "line\nbreak\r\n\ttab", "<|endoftext|></s><s>", "漢字 テキスト 🙂",
    "é é  x", "A" * 3000, "word " * 1500, "▁under", "ﬁne ½", "<0x41>", "Hello world, hello!", "\u0000", "x​y",
]


def random_ends(rng, size):
    return np.unique(np.append(rng.integers(1, size + 1, rng.integers(0, size + 1)), size))


@pytest.mark.parametrize("work", [1, 2, 3, 7, 100])
def test_pieces_of_a_merge_find_all_overlaps(work):
    rng = np.random.default_rng(work)
    for _ in range(100):
        size = int(rng.integers(1, 50))
        a, b = random_ends(rng, size), random_ends(rng, size)
        starts = [np.append(0, x[:-1]) for x in (a, b)]
        expected = [
            (i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b))
            if max(starts[0][i], starts[1][j]) < min(a[i], b[j])
        ]
        assert list(zip(*(x.tolist() for x in token_alignment.overlaps(a, b, work)))) == expected


def test_pieces_are_of_equal_work():
    a, b = np.arange(1, 1001), np.array([5, 1000])
    i, j = token_alignment.diagonal_cuts(a, b, 100)
    assert np.diff(i + j).tolist() == [100] * 10 + [2] and (i[-1], j[-1]) == (1000, 2)


def plain(texts):
    """The result for each text, from lists of (start, end, id) of its tokens."""
    first, letters = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), byte_letters()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    links, groups = [], []
    for text in texts:
        sides = []
        ids = first.encode(" " + text, add_special_tokens=False).ids if text else []
        sides.append([(i, bytes(letters[c] for c in first.id_to_token(i))) for i in ids])
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        sides.append([(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        placed = []
        for side in sides:
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            placed.append([(end - len(t), end, i) for (i, t), end in zip(side, ends)])
        a, b = placed
        links.append([(x[2], y[2]) for x in a for y in b if max(x[0], y[0]) < min(x[1], y[1])] if len(a) * len(b) < 10**7 else None)
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups.append([[[t[2] for t in side if low < t[1] <= high] for side in placed] for low, high in zip([0, *cuts], cuts)])
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for own, parts in zip(links, groups):
        text = ";".join("|".join(",".join(map(str, side)) for side in part) for part in parts)
        yield (
            *(sum(len(part[side]) for part in parts) for side in (0, 1)), len(parts), len(own),
            sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own),
            hashlib.sha256(text.encode()).hexdigest() if parts else "",
        )


def test_alignment_equals_the_plain_version(spark):
    # An input column clashes with a result, and keys repeat.
    rows = [(i if i else None, t, "kept", 9) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `my note` string, N_LINKS int").repartition(3)
    paths = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
    found = token_alignment.align_tokens(docs, *paths)
    assert found.columns == ["doc_id", "text", "my note", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    ours = {r.doc_id or 0: tuple(r)[3:] for r in found.collect()}
    assert ours == dict(enumerate(plain([t or "" for t in TEXTS])))
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0
