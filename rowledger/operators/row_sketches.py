"""Small summaries of the rows each epoch committed, to compare runs without reading the trace again.

A theta sketch stands for a set of rows. Sketches merge, so the rows of any range of
epochs come from the sketches of its epochs, and two sets can be compared by what they
share and what only one holds. A set of up to 2**log_size rows is counted exactly,
a larger one to within a few percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowledger.operators.trace import committed_trace


def epoch_sketches(trace: DataFrame, receipts: DataFrame, log_size: int = 12) -> DataFrame:
    """Per job and epoch of streaming runs, a sketch of the committed rows: ``job_id``, ``epoch_id``, ``rows``."""
    lines = committed_trace(trace, receipts, distinct=False).where(F.col("epoch_id").isNotNull())
    # The same text in two epochs is two rows, so the epoch is part of what is hashed.
    return lines.groupBy("job_id", "epoch_id").agg(F.theta_sketch_agg(F.xxhash64("epoch_id", "row_text"), log_size).alias("rows"))


def replay_differences(sketches: DataFrame, sink_jobs: DataFrame, first_epoch: int | None = None, last_epoch: int | None = None) -> DataFrame:
    """Per restarted run, how the epochs that it and the run before it both committed agree.

    Columns: ``job_id``, ``previous_job_id``, ``epochs`` (committed by both, within the given range),
    and estimated rows that ``both`` wrote, ``only_previous`` and ``only_this``. Restarts without
    a common epoch have no row.
    """
    if first_epoch is not None:
        sketches = sketches.where(F.col("epoch_id") >= first_epoch)
    if last_epoch is not None:
        sketches = sketches.where(F.col("epoch_id") <= last_epoch)
    restarts = sink_jobs.where("resumed_from is not null").select("job_id", F.col("resumed_from").alias("previous_job_id")).distinct()
    earlier = sketches.select(F.col("job_id").alias("previous_job_id"), "epoch_id", F.col("rows").alias("_before"))
    common = restarts.join(sketches, "job_id").join(earlier, ["previous_job_id", "epoch_id"])
    merged = common.groupBy("job_id", "previous_job_id").agg(
        F.count(F.lit(1)).alias("epochs"), F.theta_union_agg("_before").alias("_before"), F.theta_union_agg("rows").alias("_now")
    )
    return merged.select(
        "job_id",
        "previous_job_id",
        "epochs",
        F.theta_sketch_estimate(F.theta_intersection("_before", "_now")).alias("both"),
        F.theta_sketch_estimate(F.theta_difference("_before", "_now")).alias("only_previous"),
        F.theta_sketch_estimate(F.theta_difference("_now", "_before")).alias("only_this"),
    )
