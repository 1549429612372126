"""The operators of this package applied to the ``documents``, ``labels`` and ``pages`` tables.

Each function takes the session and the folder of the tables. Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from ..tables import read_table
from . import bpe, filter_audit, html_text, packing, quality_rules, simhash, suffix_dedup, token_alignment, token_counts, token_files, toxicity
from .tokenizer_files import text_encoder

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def end_of_text_encoder() -> Callable:
    """What makes the encoder of the English byte-level vocabulary in a task; ``<|endoftext|>`` counts as one token."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    return lambda: bpe.rank_encoder(path, "<|endoftext|>").encode


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes that they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks, keep=["doc_id"])
    return bpe.decode_ids(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        bpe.digest_of_ids(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, one row for each piece."""
    encoder = end_of_text_encoder()
    pieces = packing.pack_texts(read_table(spark, data_dir, "documents"), encoder, keep=["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, whether it exceeds 1024 tokens, and how much of it fits."""
    docs = read_table(spark, data_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.prefix_token_counts(docs, tokenizer_file("byte_bpe_50k.json"), keep=["doc_id", "n_bytes"])
    total = token_counts.total_tokens("prefix_tokens").cast("long")
    return counted.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > 1024).alias("over_limit"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to token files in order of its id, as read back from them."""
    path = tokenizer_file("word_bpe_49k.json")
    manifest = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), fresh_folder(spark, "tokens"),
        lambda: text_encoder(path, "<u2").encode, order="doc_id", dtype="<u2",  # all 49,408 ids fit in 16 bits
    )
    return token_files.read_token_files(spark, manifest, "doc_id").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the learned quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(docs, rules, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs.where(f"not ({HELD_OUT})"), read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, in all orders of the filters."""
    failures = filter_audit.with_failures(read_table(spark, data_dir, "documents"), keep=["lang"])
    marks = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    lost = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_audit.audit_orders(failures.join(marks, "doc_id", "left"), "ABCDE", F.col("lang"), lost)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and which pairs go together most."""
    ranks, model = map(tokenizer_file, ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"), ranks, model, keep=["doc_id"])
