"""Stages of the corpus pipeline on small made-up texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowledger.tables import read_table

PASSAGE = " ".join(f"shared{i}" for i in range(40))
OTHER = PASSAGE.upper()


def test_cuts_leave_whole_characters(spark):
    # Made up so that the shared bytes start or end inside a character: é and è share their first byte, é and ũ their last.
    texts = [f"One é{PASSAGE}é first", f"Two ũ{PASSAGE}è second", f"1{OTHER}é third", f"2{OTHER}è fourth", "Only here: é", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = corpus_pipeline.cut_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["One  first", "Two  second", "1 third", "2 fourth", "Only here: é", ""]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    """Documents with nulls, repeated rows and repeated keys, and one without a key."""
    table = read_table(spark, odd_dir, "documents")
    made_up = spark.createDataFrame([(None, "No key.", None, None, None), (-5, None, "en", "x", 0), (-5, None, "en", "x", 0)], table.schema)
    return table.union(made_up).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_and_add_no_rows(spark, odd_dir, docs, name, stage):
    left = stage(spark, docs, odd_dir)
    assert left.columns == docs.columns
    before, after = (Counter(r.doc_id for r in df.select("doc_id").collect()) for df in (docs, left))
    assert after and after <= before
    assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_near_copies_leave_one_row(spark, odd_dir):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(3, text), (2, text), (2, text), (9, text + " more"), (7, "Something else entirely, on its own."), (5, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, odd_dir).collect())
    assert left in ([2, 4, 7], [2, 4, 7, 9])  # one more word may move the fingerprint by more than two bits


def test_pipeline_packs_what_the_stages_keep(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small)
    docs = read_table(spark, sf_small, "documents")
    assert pieces.join(docs, "doc_id", "left_anti").count() == 0
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert sizes.where("n > 2048").count() == 0
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert whole.where("n <> tokens").count() == 0 and whole.count() > 50
