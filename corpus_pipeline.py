"""From raw documents to packed training sequences, in stages that can each be run again.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. :func:`run`
writes each stage's result in the shared folder and hands the next stage what it
reads back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.llm import packing, quality_rules, simhash, suffix_dedup, toxicity
from rowledger.llm.queries import end_of_text_encoder
from rowledger.session import fresh_folder
from rowledger.tables import read_table

#: Score from which a document counts as toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Null and empty texts stay, repeated rows are judged alike."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Null and empty texts have too few words and go; repeated rows are judged alike."""
    rules = quality_rules.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Of repeated rows, one stays; texts without words are one group."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.withColumn("__place", F.struct("doc_id", "__row")), key="__place")
    chosen = groups.where("__place = component_id").select("__place.__row").distinct()
    return keyed.join(chosen, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur in several places, cut between characters. A null text becomes empty."""
    left = suffix_dedup.remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept_text").cast("string"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their ids. A null or empty text is its end token; repeated rows are packed each."""
    return packing.pack_texts(docs, end_of_text_encoder(), keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``. An empty table gives no rows."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
