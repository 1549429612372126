"""Jobs that audit the trace and receipt tables (``trace_rows``, ``commit_receipts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.operators import row_sketches
from rowledger.operators import trace_audits as ta
from rowledger.operators.trace import committed_trace as _committed_trace
from rowledger.plans.generators import READ_BY_FORMAT_SQL, resolved_configs
from rowledger.operators import configs as cfg
from rowledger.session import fresh_folder
from rowledger.tables import latest_version, read_table, version_folder


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def committed_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lines that a commit counted."""
    return _committed_trace(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def job_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace-sink job, what its receipts say."""
    return ta.job_commit_summary(_t(spark, data_dir, "sink_jobs"), _t(spark, data_dir, "commit_receipts"))


def epoch_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streaming job and epoch, what committed."""
    return ta.epoch_commit_summary(_t(spark, data_dir, "commit_receipts"))


def trace_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each committed receipt against the lines its attempt traced."""
    return ta.trace_receipt_reconciliation(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def orphan_trace_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task attempts that traced lines but left no receipt."""
    return ta.orphan_trace_attempts(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def aborted_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task attempts that ended with the abort marker."""
    return ta.aborted_attempts(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def duplicate_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lines delivered more than once verbatim."""
    return ta.duplicate_lines(_t(spark, data_dir, "trace_rows"))


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts recorded more than once verbatim."""
    return ta.duplicate_receipts(_t(spark, data_dir, "commit_receipts"))


def replayed_rows_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a streaming query committed in more than one run."""
    return ta.replayed_rows_across_runs(
        _t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"), _t(spark, data_dir, "sink_jobs")
    )


def retry_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: tasks, attempts, retries and failures, from the trace alone."""
    return ta.retry_statistics(_t(spark, data_dir, "trace_rows"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed batch write, how unevenly rows spread over writers."""
    return ta.partition_skew(_t(spark, data_dir, "commit_receipts"))


def top_jobs_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten jobs with the most committed lines."""
    return ta.top_jobs_by_rows(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def approx_distinct_rows_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, an estimate of its distinct committed rows."""
    return ta.approx_distinct_rows_per_job(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def approx_row_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job kind, estimated median and tail lengths of committed rows."""
    return ta.approx_row_length_quantiles(
        _t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"), _t(spark, data_dir, "sink_jobs")
    )


def heavy_hitter_row_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row texts that make up at least 0.1% of all trace lines."""
    return ta.heavy_hitter_row_texts(_t(spark, data_dir, "trace_rows"))


def epoch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streaming epoch, the seconds from its first traced line to its commit."""
    return ta.epoch_latency(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def receipts_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Maintain the committed-receipts table keyed by (job, epoch).

    The receipts are merged into the newest version of the table in
    ``table_dir`` (a new table by default), then merged again to show that the
    merge is idempotent. Each version is written to a folder of its own.
    """
    base = table_dir or fresh_folder(spark, "receipts-table")
    incoming = _t(spark, data_dir, "commit_receipts")
    for _ in range(2):
        version, current = latest_version(spark, base)
        merged = ta.merge_committed_receipts(current, incoming)
        merged.write.mode("errorifexists").parquet(version_folder(base, version + 1))
    return latest_version(spark, base)[1]


def export_committed_trace(rows: DataFrame, out: str) -> None:
    """Write committed lines to ``out`` partitioned by job, replacing only the jobs written.

    Lines are gathered by job first, so a small job is one file and a large one a few of even size.
    """
    (
        rows.hint("rebalance", "job_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("job_id")
        .parquet(out)
    )


def trace_export_by_job(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the committed trace partitioned by job; re-exporting replaces each job's part.

    Dynamic partition overwrite replaces the folders of the jobs being written
    and leaves other jobs' folders alone, so exporting again gives the same
    folder rather than adding to it.
    """
    out = export_dir or fresh_folder(spark, "trace-export")
    export_committed_trace(committed_trace(spark, data_dir), out)
    exported = spark.read.parquet(out)
    return exported.groupBy(F.col("job_id").cast("string").alias("job_id")).agg(F.count(F.lit(1)).alias("rows"))


def trace_ingest_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw trace lines into a clean table and a quarantine table by reason.

    One pass: every line is classified once and written once, into
    ``{out}/table=clean`` (valid lines) or ``{out}/table=quarantine`` (the
    others, with their reason).
    """
    out = out_dir or fresh_folder(spark, "trace-ingest")
    classified = ta.classify_trace_lines(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "sink_jobs"))
    valid = F.col("reason") == "valid"
    (
        classified.select(
            "*", F.when(valid, "clean").otherwise("quarantine").alias("table")
        )
        .withColumn("reason", F.when(~valid, F.col("reason")))
        .write.partitionBy("table")
        .parquet(out)
    )
    landed = spark.read.parquet(out)
    return landed.groupBy(F.coalesce("reason", F.lit("valid")).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def daily_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and kind: jobs and their outcomes."""
    jobs = _t(spark, data_dir, "sink_jobs")
    summary = ta.job_commit_summary(jobs, _t(spark, data_dir, "commit_receipts")).select("job_id", "status")
    j = jobs.join(summary, "job_id", "left")
    # Calendar day in UTC, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000)).cast("int"))

    def trace_status(s: str):
        return F.count(F.when((F.col("sink") == "trace") & (F.col("status") == s), 1))
    return j.groupBy(day.alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("jobs"),
        trace_status("committed").alias("committed"),
        trace_status("aborted").alias("aborted"),
        trace_status("has_failed_epochs").alias("has_failed_epochs"),
        trace_status("no_receipts").alias("no_receipts"),
        F.count(F.when(F.col("sink") == "files", 1)).alias("file_sink"),
    )


def job_config_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each committed generator-fed batch write against its load request."""
    jobs = _t(spark, data_dir, "sink_jobs")
    summary = ta.job_commit_summary(jobs, _t(spark, data_dir, "commit_receipts"))
    expected = cfg.valid_configs(resolved_configs(spark, data_dir), "batch_source").select(
        "config_id",
        (F.col("partitions").cast("bigint") * F.col("rows_per_partition").cast("bigint")).alias("expected_rows"),
    )
    batch = jobs.where((F.col("kind") == "batch") & F.col("config_id").isNotNull()).select("job_id", "config_id")
    j = (
        batch.join(summary.where(F.col("status") == "committed").select("job_id", "committed_rows"), "job_id")
        .join(expected, "config_id", "left")
    )
    return j.select(
        "job_id",
        "config_id",
        "expected_rows",
        "committed_rows",
        F.when(F.col("expected_rows").isNotNull(), F.col("expected_rows") == F.col("committed_rows")).alias(
            "consistent"
        ),
    )


def microbatch_trace_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each committed epoch of generator-fed micro-batch runs against partitions x rows."""
    jobs = _t(spark, data_dir, "sink_jobs")
    receipts = _t(spark, data_dir, "commit_receipts")
    trace = _t(spark, data_dir, "trace_rows")
    valid = cfg.valid_configs(resolved_configs(spark, data_dir), "microbatch_source").select(
        "config_id",
        (F.col("partitions").cast("bigint") * F.col("rows_per_partition").cast("bigint")).alias("expected_rows"),
    )
    runs = (
        jobs.where((F.col("kind") == "microbatch") & (F.col("sink") == "trace"))
        .select("job_id", "config_id")
        .join(valid, "config_id")
        .select("job_id", "expected_rows")
    )
    committed = (
        receipts.distinct()
        .where(ta.norm_status() == "committed")
        .join(runs, "job_id", "left_semi")
        .groupBy("job_id", "epoch_id")
        .agg(F.sum(F.coalesce("row_count", F.lit(0))).cast("bigint").alias("committed_rows"))
    )
    traced = (
        _committed_trace(trace.join(runs, "job_id", "left_semi"), receipts, distinct=False)
        .groupBy("job_id", "epoch_id")
        .agg(F.countDistinct("row_text").alias("traced_rows"))
    )
    j = ta._null_safe_join(committed, traced, ["job_id", "epoch_id"], ["epoch_id"], "left")
    out = j.select(
        F.col("l.job_id").alias("job_id"),
        F.col("l.epoch_id").alias("epoch_id"),
        F.col("l.committed_rows").alias("committed_rows"),
        F.coalesce(F.col("r.traced_rows"), F.lit(0)).cast("bigint").alias("traced_rows"),
    ).join(runs, "job_id")
    return out.select(
        "job_id",
        "epoch_id",
        "expected_rows",
        "committed_rows",
        "traced_rows",
        ((F.col("expected_rows") == F.col("committed_rows")) & (F.col("committed_rows") == F.col("traced_rows"))).alias(
            "ok"
        ),
    )


def job_write_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: committed lines per second of writing time."""
    return ta.job_write_rate(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def attempt_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed task receipt: seconds between the attempt's last line and its receipt."""
    return ta.attempt_commit_lag(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts"))


def replay_differences(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per restarted run, whether the epochs it replayed hold the rows that the run before it had committed.

    The sketches are kept in ``table_dir`` (a new folder by default), so other runs and
    ranges of epochs can be compared without reading the trace again.
    """
    out = table_dir or fresh_folder(spark, "epoch-sketches")
    row_sketches.epoch_sketches(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "commit_receipts")).write.parquet(out)
    return row_sketches.replay_differences(spark.read.parquet(out), _t(spark, data_dir, "sink_jobs"))


def continuous_pacing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous-source partitions that traced more than two rows in a one-second epoch."""
    return ta.continuous_pacing_violations(_t(spark, data_dir, "trace_rows"), _t(spark, data_dir, "sink_jobs"))


# Reference SQL (DuckDB dialect).

COMMITTED_TRACE_SQL = """
SELECT DISTINCT t.* FROM trace_rows t
WHERE t.task_token IS NOT NULL AND t.row_text <> '>>> ABORTED <<<'
  AND EXISTS (SELECT 1 FROM commit_receipts c
              WHERE c.job_id = t.job_id AND c.epoch_id IS NOT DISTINCT FROM t.epoch_id
                AND c.task_token = t.task_token AND lower(trim(c.status)) = 'committed')
"""

_CT = "WITH ct AS (" + COMMITTED_TRACE_SQL + ")\n"

# Exact counts, which the sketches equal for up to 4096 rows.
REPLAY_DIFFERENCES_SQL = _CT + """,
r AS (SELECT DISTINCT job_id, epoch_id, row_text FROM ct WHERE epoch_id IS NOT NULL),
p AS (SELECT DISTINCT j.job_id, j.resumed_from AS previous_job_id, a.epoch_id
      FROM sink_jobs j JOIN r a ON a.job_id = j.job_id JOIN r b ON b.job_id = j.resumed_from AND b.epoch_id = a.epoch_id),
u AS (SELECT p.job_id, p.previous_job_id, r.epoch_id, r.row_text,
             bool_or(r.job_id = p.job_id) AS now, bool_or(r.job_id = p.previous_job_id) AS before
      FROM p JOIN r ON r.epoch_id = p.epoch_id AND r.job_id IN (p.job_id, p.previous_job_id) GROUP BY ALL)
SELECT job_id, previous_job_id, count(DISTINCT epoch_id) AS epochs, count(*) FILTER (WHERE now AND before) AS both,
       count(*) FILTER (WHERE NOT now) AS only_previous, count(*) FILTER (WHERE NOT before) AS only_this
FROM u GROUP BY ALL
"""

JOB_COMMIT_SUMMARY_SQL = """
WITH dr AS (SELECT DISTINCT * FROM commit_receipts),
r AS (SELECT *, lower(trim(status)) AS s FROM dr),
pe AS (
  SELECT job_id, epoch_id, count(*) FILTER (WHERE s = 'committed') AS c, count(*) FILTER (WHERE s = 'aborted') AS a,
         sum(CASE WHEN s = 'committed' THEN coalesce(row_count, 0) END) AS rws
  FROM r GROUP BY job_id, epoch_id
),
pj AS (
  SELECT job_id, sum(c) AS cr, sum(a) AS ar, coalesce(sum(rws), 0) AS rws,
         count(*) FILTER (WHERE c > 0 AND epoch_id IS NOT NULL) AS ce,
         count(*) FILTER (WHERE a > 0 AND c = 0) AS fe
  FROM pe GROUP BY job_id
)
SELECT j.job_id, j.kind, coalesce(cr, 0)::BIGINT AS committed_receipts, coalesce(ar, 0)::BIGINT AS aborted_receipts,
  coalesce(rws, 0)::BIGINT AS committed_rows, coalesce(ce, 0)::BIGINT AS committed_epochs,
  CASE WHEN pj.job_id IS NULL THEN 'no_receipts'
       WHEN j.kind = 'batch' THEN CASE WHEN ar > 0 THEN 'aborted' ELSE 'committed' END
       WHEN fe > 0 THEN 'has_failed_epochs' ELSE 'committed' END AS status
FROM sink_jobs j LEFT JOIN pj USING (job_id)
WHERE j.sink = 'trace'
"""

EPOCH_COMMIT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM commit_receipts WHERE epoch_id IS NOT NULL)
SELECT job_id, epoch_id,
  count(DISTINCT CASE WHEN lower(trim(status)) = 'committed' THEN partition_id END) AS committed_partitions,
  coalesce(sum(CASE WHEN lower(trim(status)) = 'committed' THEN coalesce(row_count, 0) END), 0)::BIGINT AS committed_rows,
  bool_or(lower(trim(status)) = 'aborted') AS aborted,
  max(CASE WHEN lower(trim(status)) = 'committed' THEN reported_at END) AS committed_at
FROM r GROUP BY job_id, epoch_id
"""

TRACE_RECEIPT_RECONCILIATION_SQL = """
WITH rec AS (SELECT DISTINCT * FROM commit_receipts
             WHERE lower(trim(status)) = 'committed' AND task_token IS NOT NULL),
tr AS (SELECT job_id, epoch_id, task_token, count(*) AS n
       FROM (SELECT DISTINCT * FROM trace_rows WHERE task_token IS NOT NULL AND row_text <> '>>> ABORTED <<<')
       GROUP BY ALL)
SELECT rec.job_id, rec.epoch_id, rec.partition_id, rec.task_token, rec.row_count,
  coalesce(tr.n, 0)::BIGINT AS traced_rows,
  CASE WHEN rec.row_count IS NULL THEN NULL ELSE coalesce(tr.n, 0) = rec.row_count END AS matches
FROM rec LEFT JOIN tr ON tr.job_id = rec.job_id AND tr.epoch_id IS NOT DISTINCT FROM rec.epoch_id
  AND tr.task_token = rec.task_token
"""

_ATTEMPTS = """
att AS (
  SELECT job_id, epoch_id, partition_id, attempt_number, task_token,
    count(*) FILTER (WHERE row_text <> '>>> ABORTED <<<') AS rws,
    bool_or(row_text = '>>> ABORTED <<<') AS ended_aborted
  FROM (SELECT DISTINCT * FROM trace_rows WHERE task_token IS NOT NULL)
  GROUP BY job_id, epoch_id, partition_id, attempt_number, task_token
)
"""

ORPHAN_TRACE_ATTEMPTS_SQL = "WITH " + _ATTEMPTS + """
SELECT job_id, epoch_id, partition_id, attempt_number, task_token, rws AS rows, ended_aborted
FROM att WHERE NOT EXISTS (SELECT 1 FROM commit_receipts c WHERE c.job_id = att.job_id AND c.task_token = att.task_token)
"""

ABORTED_ATTEMPTS_SQL = "WITH " + _ATTEMPTS + """
SELECT job_id, epoch_id, partition_id, attempt_number, task_token, rws AS rows_before_abort,
  EXISTS (SELECT 1 FROM commit_receipts c WHERE lower(trim(c.status)) = 'committed' AND c.job_id = att.job_id
          AND c.epoch_id IS NOT DISTINCT FROM att.epoch_id AND c.partition_id = att.partition_id
          AND c.task_token <> att.task_token) AS recovered
FROM att WHERE ended_aborted
"""

DUPLICATE_TRACE_LINES_SQL = """
SELECT job_id, epoch_id, partition_id, attempt_number, task_token, row_text, written_at, count(*) AS copies
FROM trace_rows GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_RECEIPTS_SQL = """
SELECT job_id, epoch_id, status, partition_id, task_token, reported_at, copies FROM (
  SELECT job_id, epoch_id, mode, status, partition_id, attempt_number, task_token, row_count, reported_at, count(*) AS copies
  FROM commit_receipts GROUP BY ALL HAVING count(*) >= 2)
"""

REPLAYED_ROWS_ACROSS_RUNS_SQL = _CT + """
SELECT j.checkpoint, ct.epoch_id, ct.row_text, count(DISTINCT ct.job_id) AS runs
FROM ct JOIN sink_jobs j USING (job_id)
WHERE ct.epoch_id IS NOT NULL AND j.checkpoint IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ct.job_id) > 1
"""

RETRY_STATISTICS_SQL = """
WITH pt AS (SELECT job_id, epoch_id, partition_id, count(DISTINCT task_token) AS n FROM trace_rows GROUP BY ALL),
t AS (SELECT job_id, count(*) AS tasks, count(*) FILTER (WHERE n > 1) AS retried_tasks FROM pt GROUP BY job_id),
a AS (SELECT job_id, count(DISTINCT task_token) AS attempts, max(attempt_number) AS max_attempt,
        count(DISTINCT CASE WHEN row_text = '>>> ABORTED <<<' THEN task_token END) AS failed_attempts
      FROM trace_rows GROUP BY job_id)
SELECT job_id, tasks, attempts, retried_tasks, max_attempt, failed_attempts FROM t JOIN a USING (job_id)
"""

PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT * FROM commit_receipts
           WHERE epoch_id IS NULL AND lower(trim(status)) = 'committed' AND row_count IS NOT NULL)
SELECT job_id, count(DISTINCT partition_id) AS partitions, sum(row_count)::BIGINT AS total_rows,
  max(row_count) AS max_rows, sum(row_count) / count(*) AS mean_rows,
  CASE WHEN sum(row_count) = 0 THEN NULL ELSE max(row_count) / (sum(row_count) / count(*)) END AS skew
FROM r GROUP BY job_id
"""

TOP_JOBS_BY_ROWS_SQL = _CT + """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, job_id ASC) AS INTEGER) AS rank, job_id, rows FROM (
  SELECT job_id, count(*) AS rows FROM ct GROUP BY job_id ORDER BY rows DESC, job_id ASC LIMIT 10)
"""

EPOCH_LATENCY_SQL = """
WITH f AS (SELECT job_id, epoch_id, min(written_at) AS first_write FROM trace_rows
           WHERE epoch_id IS NOT NULL AND written_at IS NOT NULL GROUP BY ALL),
c AS (SELECT job_id, epoch_id, max(reported_at) AS committed_at FROM commit_receipts
      WHERE epoch_id IS NOT NULL AND lower(trim(status)) = 'committed' GROUP BY ALL)
SELECT job_id, epoch_id, first_write, committed_at,
  (epoch_us(committed_at) - epoch_us(first_write)) / 1e6 AS latency_seconds
FROM f JOIN c USING (job_id, epoch_id)
"""

RECEIPTS_UPSERT_SQL = """
WITH c AS (SELECT * FROM commit_receipts WHERE lower(trim(status)) = 'committed'),
m AS (SELECT job_id, epoch_id, max(reported_at) AS latest FROM c GROUP BY ALL)
SELECT DISTINCT c.job_id, c.epoch_id, c.partition_id, c.attempt_number, c.task_token, c.row_count, c.reported_at
FROM c JOIN m ON c.job_id = m.job_id AND c.epoch_id IS NOT DISTINCT FROM m.epoch_id AND c.reported_at = m.latest
"""

TRACE_EXPORT_BY_JOB_SQL = _CT + "SELECT job_id, count(*) AS rows FROM ct GROUP BY job_id"

TRACE_INGEST_VALIDATION_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM sink_jobs j WHERE j.job_id = t.job_id) THEN 'unknown_job'
              WHEN t.partition_id < 0 OR t.attempt_number < 0 THEN 'negative_id'
              WHEN t.task_token IS NULL THEN 'null_token'
              WHEN t.written_at IS NULL THEN 'null_time' ELSE 'valid' END AS reason
  FROM trace_rows t) GROUP BY reason
"""

DAILY_JOB_OUTCOMES_SQL = "WITH s AS (" + JOB_COMMIT_SUMMARY_SQL + """)
SELECT CAST(j.started_at AT TIME ZONE 'UTC' AS DATE) AS day, j.kind, count(*) AS jobs,
  count(*) FILTER (WHERE j.sink = 'trace' AND s.status = 'committed') AS committed,
  count(*) FILTER (WHERE j.sink = 'trace' AND s.status = 'aborted') AS aborted,
  count(*) FILTER (WHERE j.sink = 'trace' AND s.status = 'has_failed_epochs') AS has_failed_epochs,
  count(*) FILTER (WHERE j.sink = 'trace' AND s.status = 'no_receipts') AS no_receipts,
  count(*) FILTER (WHERE j.sink = 'files') AS file_sink
FROM sink_jobs j LEFT JOIN s USING (job_id) GROUP BY ALL
"""

CONTINUOUS_PACING_CHECK_SQL = r"""
WITH t AS (
  SELECT job_id, epoch_id,
    CAST(regexp_extract(row_text, '^\[Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of (-?[0-9]+) and ([0-9]+)\]$', 1) AS INTEGER) AS p,
    CAST(regexp_extract(row_text, '^\[Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of (-?[0-9]+) and ([0-9]+)\]$', 2) AS BIGINT) AS n
  FROM trace_rows
  WHERE epoch_id IS NOT NULL
    AND regexp_full_match(row_text, '\[Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of (-?[0-9]+) and ([0-9]+)\]')
    AND job_id IN (SELECT job_id FROM sink_jobs WHERE kind = 'continuous')
)
SELECT job_id, epoch_id, p AS partition, count(DISTINCT n) AS rows FROM t GROUP BY ALL HAVING count(DISTINCT n) > 2
"""

JOB_CONFIG_CONSISTENCY_SQL = "WITH s AS (" + JOB_COMMIT_SUMMARY_SQL + "), rbf AS (" + READ_BY_FORMAT_SQL + """)
SELECT j.job_id, j.config_id, e.expected_rows, s.committed_rows,
  CASE WHEN e.expected_rows IS NULL THEN NULL ELSE e.expected_rows = s.committed_rows END AS consistent
FROM sink_jobs j JOIN s USING (job_id)
LEFT JOIN (SELECT config_id, CAST(partitions AS BIGINT) * rows_per_partition AS expected_rows
           FROM rbf WHERE role = 'batch_source' AND valid) e ON e.config_id = j.config_id
WHERE j.kind = 'batch' AND j.config_id IS NOT NULL AND s.status = 'committed'
"""

MICROBATCH_TRACE_SIZE_CHECK_SQL = _CT + ", rbf AS (" + READ_BY_FORMAT_SQL + """),
runs AS (SELECT j.job_id, CAST(r.partitions AS BIGINT) * r.rows_per_partition AS expected_rows
         FROM sink_jobs j JOIN rbf r ON r.config_id = j.config_id AND r.role = 'microbatch_source' AND r.valid
         WHERE j.kind = 'microbatch' AND j.sink = 'trace'),
c AS (SELECT job_id, epoch_id, sum(coalesce(row_count, 0))::BIGINT AS committed_rows
      FROM (SELECT DISTINCT * FROM commit_receipts) WHERE lower(trim(status)) = 'committed'
        AND job_id IN (SELECT job_id FROM runs) GROUP BY ALL),
t AS (SELECT job_id, epoch_id, count(DISTINCT row_text) AS traced_rows FROM ct GROUP BY ALL)
SELECT c.job_id, c.epoch_id, runs.expected_rows, c.committed_rows, coalesce(t.traced_rows, 0) AS traced_rows,
  runs.expected_rows = c.committed_rows AND c.committed_rows = coalesce(t.traced_rows, 0) AS ok
FROM c JOIN runs USING (job_id) LEFT JOIN t ON t.job_id = c.job_id AND t.epoch_id IS NOT DISTINCT FROM c.epoch_id
"""

JOB_WRITE_RATE_SQL = _CT + """
SELECT job_id, count(*) AS rows, min(written_at) AS first_write, max(written_at) AS last_write,
  (epoch_us(max(written_at)) - epoch_us(min(written_at))) / 1e6 AS seconds,
  CASE WHEN max(written_at) > min(written_at)
       THEN count(*) / ((epoch_us(max(written_at)) - epoch_us(min(written_at))) / 1e6) END AS rows_per_second
FROM ct WHERE written_at IS NOT NULL GROUP BY job_id
"""

ATTEMPT_COMMIT_LAG_SQL = """
WITH l AS (SELECT job_id, epoch_id, task_token, max(written_at) AS last_write FROM trace_rows
           WHERE task_token IS NOT NULL AND written_at IS NOT NULL GROUP BY ALL),
r AS (SELECT job_id, epoch_id, partition_id, task_token, max(reported_at) AS reported_at FROM commit_receipts
      WHERE lower(trim(status)) = 'committed' AND task_token IS NOT NULL GROUP BY ALL)
SELECT r.job_id, r.epoch_id, r.partition_id, r.task_token, l.last_write, r.reported_at,
  (epoch_us(r.reported_at) - epoch_us(l.last_write)) / 1e6 AS lag_seconds
FROM r JOIN l ON l.job_id = r.job_id AND l.epoch_id IS NOT DISTINCT FROM r.epoch_id AND l.task_token = r.task_token
"""
