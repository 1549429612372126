"""Reports over the job register (``sink_jobs``): modes, restarts, checkpoints."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def norm_log(col: str = "log") -> F.Column:
    return F.lower(F.trim(F.col(col)))


def mode_usage(sink_jobs: DataFrame) -> DataFrame:
    """Jobs per kind and per mode (trimmed, lower-cased)."""
    return sink_jobs.groupBy("kind", F.lower(F.trim("mode")).alias("mode")).agg(F.count("job_id").alias("jobs"))


def run_lineage(sink_jobs: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every run's root run and restart depth, following ``resumed_from`` links.

    Pointer doubling: each round replaces a run's current ancestor by that
    ancestor's ancestor and adds the step counts, so chains of any length
    resolve in log2(longest chain) rounds of distributed joins; they end when no
    ancestor changes. A run whose chain
    never reaches a run without a known predecessor lies on or leads into a
    cycle; its root and depth are null. Lineage is cut with ``checkpoint()``
    every round.
    """
    from rowledger.session import scratch_root

    spark = sink_jobs.sparkSession
    scratch_root(spark)  # checkpoint() below needs the session's shared folder
    jobs = sink_jobs.select("job_id", "resumed_from")
    known = jobs.select(F.col("job_id").alias("parent"))
    edges = jobs.join(known, jobs["resumed_from"] == known["parent"], "left").select(
        "job_id", F.col("parent")
    )
    # f(j) = parent(j), or j itself for a root; d(j) = 1 for a step, 0 at a root.
    state = edges.select(
        "job_id",
        F.coalesce("parent", "job_id").alias("anc"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("depth"),
    )
    rounds = max_rounds
    if rounds is None:
        n = jobs.count()
        rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        step = state.select(
            F.col("job_id").alias("s_job"), F.col("anc").alias("s_anc"), F.col("depth").alias("s_depth")
        )
        moved = state.join(step, state["anc"] == step["s_job"], "left").select(
            "job_id",
            F.coalesce("s_anc", "anc").alias("anc"),
            (F.col("depth") + F.coalesce("s_depth", F.lit(0))).alias("depth"),
            (F.col("s_anc") != F.col("anc")).alias("moved"),
        ).checkpoint()
        state = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    roots = edges.where(F.col("parent").isNull()).select(F.col("job_id").alias("root"))
    out = state.join(roots, state["anc"] == roots["root"], "left")
    return out.select(
        "job_id",
        F.col("root").alias("root_job_id"),
        F.when(F.col("root").isNotNull(), F.col("depth")).cast("int").alias("depth"),
    )


def checkpoint_run_summary(sink_jobs: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Per checkpoint: runs, start times, whether the latest run is still going, committed batches."""
    runs = sink_jobs.where(F.col("checkpoint").isNotNull())
    per_cp = runs.groupBy("checkpoint").agg(
        F.countDistinct("job_id").alias("runs"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.when(F.countDistinct("kind") > 1, F.lit("mixed")).otherwise(F.first("kind")).alias("kind"),
        F.max_by(F.col("stopped_at").isNull(), F.struct("started_at", "job_id")).alias("running"),
    )
    commits = (
        offset_log.where(norm_log() == "commits")
        .join(runs.select("job_id", "checkpoint"), "job_id")
        .groupBy("checkpoint")
        .agg(F.countDistinct("batch_id").alias("committed_batches"))
    )
    return per_cp.join(commits, "checkpoint", "left").select(
        "checkpoint",
        "kind",
        "runs",
        "first_started_at",
        "last_started_at",
        "running",
        F.coalesce("committed_batches", F.lit(0)).cast("bigint").alias("committed_batches"),
    )


def restart_downtime(sink_jobs: DataFrame) -> DataFrame:
    """Per restarted run: how long its query was down between the previous run's stop and this start.

    Runs whose predecessor is unknown are skipped; the gap is null when the
    predecessor's stop was never recorded, and negative when the runs overlap.
    """
    runs = sink_jobs.select("job_id", "checkpoint", "resumed_from", "started_at")
    prev = sink_jobs.select(
        F.col("job_id").alias("resumed_from"), F.col("stopped_at").alias("previous_stopped_at")
    )
    j = runs.where(F.col("resumed_from").isNotNull()).join(prev, "resumed_from")
    gap = (F.unix_micros("started_at") - F.unix_micros("previous_stopped_at")) / F.lit(1_000_000.0)
    return j.select(
        "job_id",
        "checkpoint",
        "resumed_from",
        "previous_stopped_at",
        "started_at",
        gap.alias("downtime_seconds"),
    )
