"""The document-term matrix and the filter audit against plain counts."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowledger.llm import filter_audit, term_matrix

MANY = " ".join(f"word{i}" for i in range(120))
# Made up for the tests: odd white space, repeated texts and keys, null keys, texts and languages.
ROWS = [
    (5, MANY, "en"), (3, MANY, "en"), (3, MANY, "en"), (9, MANY, "de"), (None, MANY, None), (7, None, "en"), (8, "", ""),
    (1, "same " * 150, "de"), (2, f"{MANY} #", "de"), (4, MANY.upper(), "en"), (6, "A b\x0bc\x1cd  e", "de"), (10, "É" * 3 + "A", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, lang string, n_words int").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_matrix_numbers_words_once_for_the_corpus(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", shard_bytes)
    number, rows = {}, 0
    for shard in term_matrix.term_matrix(docs, keep=["text"]).collect():
        starts, terms, counts = (np.frombuffer(shard[c], t) for c, t in (("starts", "<i8"), ("terms", "<i8"), ("counts", "<u4")))
        for i, row in enumerate(shard.rows):
            rows += 1
            own = Counter(words(row.text))
            entries = dict(zip(terms[starts[i] : starts[i + 1]].tolist(), counts[starts[i] : starts[i + 1]].tolist()))
            assert sorted(entries.values()) == sorted(own.values())
            if len(own) == 1:  # the entry of a single word tells the word's number
                number.setdefault(*own, *entries)
            for word in own.keys() & number.keys():
                assert entries[number[word]] == own[word]
    assert rows == len(ROWS)


def test_word_totals(docs):
    totals = term_matrix.word_totals(docs)
    assert totals.columns == ["doc_id", "text", "lang", "n_words", "n_distinct"]
    assert all((r.n_words, r.n_distinct) == (len(words(r.text)), len(set(words(r.text)))) for r in totals.collect())
    assert term_matrix.word_totals(docs.limit(0)).count() == 0


def plain_failures(key, text):
    text = text or ""
    own, earlier = words(text), [k for k, t, _ in ROWS if (t or "") == text and k is not None]
    return {
        "A": len(own) < 100,
        "B": 100 * len(set(own)) < 80 * len(own),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": key is not None and min(earlier) < key,
    }


def test_audit_equals_applying_the_filters_in_each_order(docs):
    failures = filter_audit.with_failures(docs, keep=["lang"])
    found = filter_audit.audit_orders(failures, "ABCDE", F.col("lang"), {"small_lost": F.col("doc_id") < 5}).collect()
    expected, shapley = {}, Counter()
    rows = [(lang or "", plain_failures(key, text), key is not None and key < 5) for key, text, lang in ROWS]
    for order in permutations("ABCDE"):
        for part in {r[0] for r in rows}:
            left, gone = [r for r in rows if r[0] == part], []
            everything = list(left)
            for step, name in enumerate(order, 1):
                out = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                alone = [r for r in everything if r[1][name] and sum(r[1].values()) == 1]
                redundant = [r for r in gone if r[1][name]]
                expected[part, "".join(order), step] = len(left), len(out), len(redundant), len(alone), sum(r[2] for r in out)
                shapley[part, name] += len(out)
                gone += out
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[3:8] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_orders(failures.limit(0), "ABCDE", F.col("lang")).count() == 0
