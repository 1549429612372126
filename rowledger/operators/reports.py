"""Summaries of one sink job read back from the sink's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowledger.functions.text import ABORT_MARKER
from rowledger.operators.trace import committed_trace, norm_status


def job_abort_report(trace: DataFrame, receipts: DataFrame, job_id: str, partition_id: int) -> DataFrame:
    """One row for a job: its status, committed rows, aborted receipts and the
    number of attempts of ``partition_id`` that ended with the abort marker."""
    job_receipts = receipts.where(F.col("job_id") == job_id)
    job_trace = trace.where(F.col("job_id") == job_id)
    status = job_receipts.agg(
        F.when(F.max((norm_status() == "aborted").cast("int")) == 1, F.lit("aborted"))
        .when(F.count(F.lit(1)) == 0, F.lit("no_receipts"))
        .otherwise(F.lit("committed"))
        .alias("job_status"),
        F.count(F.when(norm_status() == "aborted", 1)).alias("aborted_receipts"),
    )
    committed = committed_trace(job_trace, job_receipts).agg(F.count(F.lit(1)).alias("committed_rows"))
    failed = (
        job_trace.where((F.col("partition_id") == partition_id) & (F.col("row_text") == ABORT_MARKER))
        .agg(F.countDistinct("task_token").alias("failed_attempts"))
    )
    # Each side is a single global aggregate row; tag and join them on a constant key.
    one = F.lit(1).alias("_k")
    return (
        status.select("*", one)
        .join(committed.select("*", one), "_k")
        .join(failed.select("*", one), "_k")
        .select("job_status", "committed_rows", "aborted_receipts", "failed_attempts")
    )
