"""Audits of the trace and the receipts: what committed, what failed, what repeated.

All of these are declarative aggregations and joins. Per-job aggregates use
partial (map-side) aggregation, so a job that holds a large share of the lines
does not concentrate raw rows on one task; the receipts side of the joins is
one row per task and is left to the optimizer's size-checked join choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rowledger.functions.text import ABORT_MARKER, CONTINUOUS_TEXT
from rowledger.operators.trace import committed_receipts, committed_trace, norm_status

ATTEMPT_KEY = ["job_id", "epoch_id", "partition_id", "attempt_number", "task_token"]


def _is_marker() -> F.Column:
    return F.col("row_text") == ABORT_MARKER


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str], how: str) -> DataFrame:
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) if k in null_safe else F.col(f"l.{k}") == F.col(f"r.{k}")
        cond = c if cond is None else cond & c
    return l.join(r, cond, how)


def job_commit_summary(sink_jobs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per trace-sink job: receipts by status, committed rows and epochs, and the outcome."""
    dr = receipts.distinct().withColumn("s", norm_status())
    per_epoch = dr.groupBy("job_id", "epoch_id").agg(
        F.count(F.when(F.col("s") == "committed", 1)).alias("c"),
        F.count(F.when(F.col("s") == "aborted", 1)).alias("a"),
        F.sum(F.when(F.col("s") == "committed", F.coalesce("row_count", F.lit(0)))).alias("rows"),
    )
    per_job = per_epoch.groupBy("job_id").agg(
        F.sum("c").alias("committed_receipts"),
        F.sum("a").alias("aborted_receipts"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("committed_rows"),
        F.count(F.when((F.col("c") > 0) & F.col("epoch_id").isNotNull(), 1)).alias("committed_epochs"),
        F.count(F.when((F.col("a") > 0) & (F.col("c") == 0), 1)).alias("failed_epochs"),
        F.count(F.lit(1)).alias("groups"),
    )
    jobs = sink_jobs.where(F.col("sink") == "trace").select("job_id", "kind")
    j = jobs.join(per_job, "job_id", "left")
    status = (
        F.when(F.col("groups").isNull(), F.lit("no_receipts"))
        .when(F.col("kind") == "batch", F.when(F.col("aborted_receipts") > 0, "aborted").otherwise("committed"))
        .when(F.col("failed_epochs") > 0, F.lit("has_failed_epochs"))
        .otherwise(F.lit("committed"))
    )
    return j.select(
        "job_id",
        "kind",
        F.coalesce("committed_receipts", F.lit(0)).cast("bigint").alias("committed_receipts"),
        F.coalesce("aborted_receipts", F.lit(0)).cast("bigint").alias("aborted_receipts"),
        F.coalesce("committed_rows", F.lit(0)).cast("bigint").alias("committed_rows"),
        F.coalesce("committed_epochs", F.lit(0)).cast("bigint").alias("committed_epochs"),
        status.alias("status"),
    )


def epoch_commit_summary(receipts: DataFrame) -> DataFrame:
    """Per streaming job and epoch: committed partitions and rows, any abort, commit time."""
    dr = receipts.where(F.col("epoch_id").isNotNull()).distinct().withColumn("s", norm_status())
    committed = F.col("s") == "committed"
    return dr.groupBy("job_id", "epoch_id").agg(
        F.countDistinct(F.when(committed, F.col("partition_id"))).alias("committed_partitions"),
        F.coalesce(F.sum(F.when(committed, F.coalesce("row_count", F.lit(0)))), F.lit(0))
        .cast("bigint")
        .alias("committed_rows"),
        (F.count(F.when(F.col("s") == "aborted", 1)) > 0).alias("aborted"),
        F.max(F.when(committed, F.col("reported_at"))).alias("committed_at"),
    )


def trace_receipt_reconciliation(trace: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per committed receipt: the attempt's traced rows against the row count it reported."""
    traced = (
        trace.where(F.col("task_token").isNotNull() & ~_is_marker())
        .distinct()
        .groupBy("job_id", "epoch_id", "task_token")
        .agg(F.count(F.lit(1)).alias("traced_rows"))
    )
    rec = committed_receipts(receipts).where(F.col("task_token").isNotNull()).distinct()
    j = _null_safe_join(rec, traced, ["job_id", "epoch_id", "task_token"], ["epoch_id"], "left")
    traced_rows = F.coalesce(F.col("r.traced_rows"), F.lit(0)).cast("bigint")
    return j.select(
        F.col("l.job_id").alias("job_id"),
        F.col("l.epoch_id").alias("epoch_id"),
        F.col("l.partition_id").alias("partition_id"),
        F.col("l.task_token").alias("task_token"),
        F.col("l.row_count").alias("row_count"),
        traced_rows.alias("traced_rows"),
        F.when(F.col("l.row_count").isNotNull(), traced_rows == F.col("l.row_count")).alias("matches"),
    )


def _attempts(trace: DataFrame) -> DataFrame:
    """Per task attempt (non-null token): distinct non-marker lines and whether it aborted."""
    return (
        trace.where(F.col("task_token").isNotNull())
        .distinct()
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count(F.when(~_is_marker(), 1)).alias("rows"),
            (F.count(F.when(_is_marker(), 1)) > 0).alias("ended_aborted"),
        )
    )


def orphan_trace_attempts(trace: DataFrame, receipts: DataFrame) -> DataFrame:
    """Task attempts that wrote lines but left no receipt of any status."""
    tokens = receipts.where(F.col("task_token").isNotNull()).select("job_id", "task_token").distinct()
    # Few attempts lack a receipt, so the others leave before lines are compared.
    lines = trace.where(F.col("task_token").isNotNull()).join(tokens, ["job_id", "task_token"], "left_anti")
    return _attempts(lines).select(*ATTEMPT_KEY, "rows", "ended_aborted")


def aborted_attempts(trace: DataFrame, receipts: DataFrame) -> DataFrame:
    """Attempts that ended with the abort marker, how far they got, and whether the partition recovered."""
    # Markers are few and found by a filter at the scan; only their attempts' lines are compared.
    marked = trace.where(F.col("task_token").isNotNull() & _is_marker()).select("job_id", "task_token").distinct()
    aborted = _attempts(trace.join(marked, ["job_id", "task_token"], "left_semi")).where("ended_aborted")
    winners = (
        committed_receipts(receipts)
        .where(F.col("task_token").isNotNull())
        .groupBy("job_id", "epoch_id", "partition_id")
        .agg(F.countDistinct("task_token").alias("n"), F.min("task_token").alias("any_token"))
    )
    j = _null_safe_join(aborted, winners, ["job_id", "epoch_id", "partition_id"], ["epoch_id"], "left")
    recovered = F.coalesce(
        (F.col("r.n") > 1) | ((F.col("r.n") == 1) & (F.col("r.any_token") != F.col("l.task_token"))),
        F.lit(False),
    )
    return j.select(
        *[F.col(f"l.{c}").alias(c) for c in ATTEMPT_KEY],
        F.col("l.rows").alias("rows_before_abort"),
        recovered.alias("recovered"),
    )


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Rows that occur more than once verbatim (all columns, nulls equal), with their count.

    Equal rows have equal hashes, so only rows whose hash repeats are compared in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_hash")
    rows = hashed.join(repeated, "_hash", "left_semi")
    return rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    return duplicate_lines(receipts).select(
        "job_id", "epoch_id", "status", "partition_id", "task_token", "reported_at", "copies"
    )


def replayed_rows_across_runs(trace: DataFrame, receipts: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Rows one streaming query committed in more than one run, per checkpoint and epoch."""
    runs = sink_jobs.where(F.col("checkpoint").isNotNull()).select("job_id", "checkpoint")
    rows = committed_trace(trace, receipts, distinct=False).where(F.col("epoch_id").isNotNull())
    return (
        rows.join(runs, "job_id")
        .groupBy("checkpoint", "epoch_id", "row_text")
        .agg(F.countDistinct("job_id").alias("runs"))
        .where(F.col("runs") > 1)
    )


def retry_statistics(trace: DataFrame) -> DataFrame:
    """Per job, from the trace alone: tasks, attempts, retried tasks, highest attempt, failures.

    Lines are reduced to one row per task attempt once; tasks and jobs are counted from those rows.
    """
    attempts = trace.groupBy("job_id", "epoch_id", "partition_id", "task_token").agg(
        F.max("attempt_number").alias("attempt_number"), F.max(_is_marker()).alias("failed")
    )
    per_task = attempts.groupBy("job_id", "epoch_id", "partition_id").agg(F.count("task_token").alias("tokens"))
    tasks = per_task.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("tokens") > 1, 1)).alias("retried_tasks"),
    )
    # A token counts once in its job, even if several tasks carry it.
    per_token = attempts.groupBy("job_id", "task_token").agg(
        F.max("attempt_number").alias("attempt_number"), F.max("failed").alias("failed")
    )
    per_job = per_token.groupBy("job_id").agg(
        F.count("task_token").alias("attempts"),
        F.max("attempt_number").alias("max_attempt"),
        F.count(F.when(F.col("failed"), F.col("task_token"))).alias("failed_attempts"),
    )
    return tasks.join(per_job, "job_id").select(
        "job_id", "tasks", "attempts", "retried_tasks", "max_attempt", "failed_attempts"
    )


def partition_skew(receipts: DataFrame) -> DataFrame:
    """Per committed batch write: how unevenly its rows spread over writer partitions."""
    r = (
        receipts.where(F.col("epoch_id").isNull() & (norm_status() == "committed") & F.col("row_count").isNotNull())
        .distinct()
    )
    agg = r.groupBy("job_id").agg(
        F.countDistinct("partition_id").alias("partitions"),
        F.sum("row_count").alias("total_rows"),
        F.max("row_count").alias("max_rows"),
        F.count(F.lit(1)).alias("n"),
    )
    mean = F.col("total_rows") / F.col("n")
    return agg.select(
        "job_id",
        "partitions",
        "total_rows",
        "max_rows",
        mean.alias("mean_rows"),
        F.when(mean != 0, F.col("max_rows") / mean).alias("skew"),
    )


def top_jobs_by_rows(trace: DataFrame, receipts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most committed lines; ties by job id."""
    counts = committed_trace(trace, receipts).groupBy("job_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc("job_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("job_id")))
    return top.select(rank.cast("int").alias("rank"), "job_id", "rows")


def approx_distinct_rows_per_job(trace: DataFrame, receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per job, an HyperLogLog++ estimate of its distinct committed row texts."""
    return (
        committed_trace(trace, receipts, distinct=False)
        .groupBy("job_id")
        .agg(F.greatest(F.approx_count_distinct("row_text", rsd), F.lit(1)).cast("bigint").alias("approx_distinct"))
    )


def approx_row_length_quantiles(
    trace: DataFrame, receipts: DataFrame, sink_jobs: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per job kind: committed row count and approximate p50/p90/p99 text lengths (code points)."""
    rows = committed_trace(trace, receipts).join(sink_jobs.select("job_id", "kind"), "job_id")
    length = F.char_length("row_text")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "kind",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_row_texts(trace: DataFrame, share: float = 0.001) -> DataFrame:
    """Row texts that make up at least ``share`` of all lines, with exact counts.

    Two passes keep the shuffle small: the first counts 64-bit hashes of the
    texts (partial aggregation, eight bytes a line), and only hashes at or
    above the share become candidates. At most ``1/share`` hashes can pass, a
    proven bound, so the candidate list is broadcast. The second pass counts
    the candidate texts exactly, which also separates colliding texts.
    """
    hashed = trace.select("row_text", F.xxhash64("row_text").alias("h"))
    total = trace.agg(F.count(F.lit(1)).alias("n"))
    threshold = total.select((F.col("n") * F.lit(share)).alias("t"))
    hot_hashes = (
        hashed.groupBy("h")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(threshold, F.col("c") >= F.col("t"))
        .select("h")
    )
    counted = hashed.join(F.broadcast(hot_hashes), "h").groupBy("row_text").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counted.join(F.broadcast(threshold), F.col("approx_count") >= F.col("t")).select(
        "row_text", "approx_count"
    )


def epoch_latency(trace: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per streaming epoch: first traced line, commit time, and the seconds between."""
    first = (
        trace.where(F.col("epoch_id").isNotNull() & F.col("written_at").isNotNull())
        .groupBy("job_id", "epoch_id")
        .agg(F.min("written_at").alias("first_write"))
    )
    commits = (
        committed_receipts(receipts)
        .where(F.col("epoch_id").isNotNull())
        .groupBy("job_id", "epoch_id")
        .agg(F.max("reported_at").alias("committed_at"))
    )
    j = first.join(commits, ["job_id", "epoch_id"])
    seconds = (F.unix_micros("committed_at") - F.unix_micros("first_write")) / F.lit(1_000_000.0)
    return j.select("job_id", "epoch_id", "first_write", "committed_at", seconds.alias("latency_seconds"))


RECEIPT_TABLE_COLUMNS = ["job_id", "epoch_id", "partition_id", "attempt_number", "task_token", "row_count", "reported_at"]


def merge_committed_receipts(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert committed receipts keyed by (job, epoch): the latest commit's set replaces older ones.

    Applying the same commit twice leaves the table unchanged.
    """
    new = committed_receipts(incoming).select(*RECEIPT_TABLE_COLUMNS)
    merged = new if current is None else current.select(*RECEIPT_TABLE_COLUMNS).unionByName(new)
    latest = merged.groupBy("job_id", "epoch_id").agg(F.max("reported_at").alias("latest"))
    j = _null_safe_join(merged, latest, ["job_id", "epoch_id"], ["epoch_id"], "inner")
    return (
        j.where(F.col("l.reported_at") == F.col("r.latest"))
        .select(*[F.col(f"l.{c}").alias(c) for c in RECEIPT_TABLE_COLUMNS])
        .distinct()
    )


INGEST_REASONS = ("unknown_job", "negative_id", "null_token", "null_time")


def classify_trace_lines(trace: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Every trace line with the first applicable quarantine reason, or ``valid``."""
    known = sink_jobs.select("job_id", F.lit(True).alias("_known")).distinct()
    j = trace.join(known, "job_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_job"))
        .when((F.col("partition_id") < 0) | (F.col("attempt_number") < 0), F.lit("negative_id"))
        .when(F.col("task_token").isNull(), F.lit("null_token"))
        .when(F.col("written_at").isNull(), F.lit("null_time"))
        .otherwise(F.lit("valid"))
    )
    return j.select(*trace.columns, reason.alias("reason"))


def continuous_pacing_violations(trace: DataFrame, sink_jobs: DataFrame, per_epoch: int = 2) -> DataFrame:
    """Continuous-source partitions that traced more than ``per_epoch`` rows in one epoch."""
    pattern = rf"^\[{CONTINUOUS_TEXT}\]\z"
    jobs = sink_jobs.where(F.col("kind") == "continuous").select("job_id").distinct()
    rows = (
        trace.where(F.col("epoch_id").isNotNull() & F.col("row_text").rlike(pattern))
        .join(jobs, "job_id", "left_semi")
        .select(
            "job_id",
            "epoch_id",
            F.regexp_extract("row_text", pattern, 1).try_cast("int").alias("partition"),
            F.regexp_extract("row_text", pattern, 2).try_cast("bigint").alias("n"),
        )
    )
    return (
        rows.groupBy("job_id", "epoch_id", "partition")
        .agg(F.countDistinct("n").alias("rows"))
        .where(F.col("rows") > per_epoch)
    )


def job_write_rate(trace: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per job: committed lines, the span of their writing times and lines per second."""
    rows = committed_trace(trace, receipts).where(F.col("written_at").isNotNull())
    agg = rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("written_at").alias("first_write"),
        F.max("written_at").alias("last_write"),
    )
    seconds = (F.unix_micros("last_write") - F.unix_micros("first_write")) / F.lit(1_000_000.0)
    return agg.select(
        "job_id",
        "rows",
        "first_write",
        "last_write",
        seconds.alias("seconds"),
        F.when(seconds > 0, F.col("rows") / seconds).alias("rows_per_second"),
    )


def attempt_commit_lag(trace: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per committed receipt: seconds from the attempt's last traced line to the receipt."""
    last = (
        trace.where(F.col("task_token").isNotNull() & F.col("written_at").isNotNull())
        .groupBy("job_id", "epoch_id", "task_token")
        .agg(F.max("written_at").alias("last_write"))
    )
    rec = (
        committed_receipts(receipts)
        .where(F.col("task_token").isNotNull())
        .groupBy("job_id", "epoch_id", "partition_id", "task_token")
        .agg(F.max("reported_at").alias("reported_at"))
    )
    j = _null_safe_join(rec, last, ["job_id", "epoch_id", "task_token"], ["epoch_id"], "inner")
    lag = (F.unix_micros("l.reported_at") - F.unix_micros("r.last_write")) / F.lit(1_000_000.0)
    return j.select(
        F.col("l.job_id").alias("job_id"),
        F.col("l.epoch_id").alias("epoch_id"),
        F.col("l.partition_id").alias("partition_id"),
        F.col("l.task_token").alias("task_token"),
        F.col("r.last_write").alias("last_write"),
        F.col("l.reported_at").alias("reported_at"),
        lag.alias("lag_seconds"),
    )
