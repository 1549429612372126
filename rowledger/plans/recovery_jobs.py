"""Jobs that carry on where others stopped: cut-off streaming queries and aborted batch writes."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.functions.text import microbatch_row_text
from rowledger.operators import configs as cfg
from rowledger.operators.checkpoints import log_with_checkpoint, next_batches
from rowledger.operators.sink import read_trace, write_trace
from rowledger.operators.trace_audits import job_commit_summary
from rowledger.plans.generators import BATCH_GENERATOR_SQL, READ_BY_FORMAT_SQL, resolved_configs
from rowledger.plans.stream_audits import RESUME_POSITIONS_SQL
from rowledger.plans.stream_jobs import with_restarts
from rowledger.plans.trace_audits import JOB_COMMIT_SUMMARY_SQL
from rowledger.session import fresh_folder, run_concurrently
from rowledger.sources.sequence import expand_numbered_rows, sequence_table
from rowledger.tables import read_table

#: Failed jobs held by the driver at once.
WAVE = 256
AGAIN = "-again"


def restart_after_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next batch of every micro-batch query from the logs it left behind; the rows, as a table.

    The end offset of each batch is logged before its rows are written, and its commit afterwards, in two
    tables beside them. So after another outage, the same ranges come again.
    """
    folder = fresh_folder(spark, "restart")
    jobs = read_table(spark, data_dir, "sink_jobs")
    logs = log_with_checkpoint(read_table(spark, data_dir, "offset_log"), jobs)
    sizes = cfg.valid_configs(resolved_configs(spark, data_dir), "microbatch_source").select("config_id", "partitions", "rows_per_partition")
    next_batches(logs, jobs, sizes).write.parquet(f"{folder}/offsets")
    planned = spark.read.parquet(f"{folder}/offsets")
    rows = expand_numbered_rows(planned, F.col("partitions"), F.col("lo"), F.col("hi"), ["checkpoint", "batch_id", "replay"])
    text = microbatch_row_text(F.col("partition"), F.col("row"), F.col("range_lo"), F.col("range_hi"))
    rows.select("checkpoint", "batch_id", "partition", "row", text.alias("string_value"), F.col("replay").alias("replayed")).write.parquet(f"{folder}/rows")
    planned.select("checkpoint", "batch_id", F.current_timestamp().alias("committed_at")).write.parquet(f"{folder}/commits")
    return spark.read.parquet(f"{folder}/rows")


def aborted_batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every aborted batch write of generated rows again until it commits; the committed trace of the new jobs.

    Each new job is named after the failed one, keeps its save mode, and has one writer for each source partition.
    """
    path = fresh_folder(spark, "trace-again")
    jobs = read_table(spark, data_dir, "sink_jobs")
    aborted = job_commit_summary(jobs, read_table(spark, data_dir, "commit_receipts")).where("kind = 'batch' and status = 'aborted'")
    valid = cfg.valid_configs(resolved_configs(spark, data_dir), "batch_source")
    failed = jobs.join(aborted, "job_id", "left_semi").join(valid, "config_id").select("job_id", "mode", "partitions", "rows_per_partition")

    def run(job) -> None:
        rows = sequence_table(spark, job.partitions, job.rows_per_partition)
        with_restarts(lambda: write_trace(rows, path, mode=job.mode, job_id=job.job_id + AGAIN))

    found = False
    for wave in batched(failed.toLocalIterator(), WAVE):
        found = True
        run_concurrently(spark, run, wave)
    if not found:
        return spark.createDataFrame([], "failed_job_id string, job_id string, partition_id int, row_text string")
    failed_id = F.regexp_replace("job_id", f"{AGAIN}$", "")
    return read_trace(spark, path, committed_only=True).select(failed_id.alias("failed_job_id"), "job_id", "partition_id", "row_text")


# Reference SQL (DuckDB dialect).

RESTART_AFTER_OUTAGE_SQL = "WITH rp AS (" + RESUME_POSITIONS_SQL + "),\nrbf AS (" + READ_BY_FORMAT_SQL + r"""),
plans AS (SELECT j.checkpoint, o.batch_id, arg_max(o.offset_json, (o.logged_at, o.offset_json)) AS offset_json
          FROM offset_log o JOIN sink_jobs j USING (job_id) WHERE lower(trim(o.log)) = 'offsets' GROUP BY ALL),
sizes AS (SELECT checkpoint, min(config_id) AS config_id FROM sink_jobs WHERE checkpoint IS NOT NULL
          GROUP BY checkpoint HAVING count(DISTINCT config_id) = 1),
b AS (
  SELECT rp.checkpoint, next_batch_id AS batch_id, replay, rbf.partitions, CASE WHEN replay
      THEN TRY_CAST(regexp_extract(plans.offset_json, '^\{"rowNum":(-?[0-9]+)\}$', 1) AS BIGINT) - rbf.rows_per_partition
      ELSE resume_row_num END AS lo, rbf.rows_per_partition AS r
  FROM rp JOIN sizes USING (checkpoint) JOIN rbf ON rbf.config_id = sizes.config_id AND rbf.role = 'microbatch_source' AND rbf.valid
  LEFT JOIN plans ON plans.checkpoint = rp.checkpoint AND plans.batch_id = rp.next_batch_id
)
SELECT checkpoint, batch_id, CAST(p AS INTEGER) AS partition, CAST(n AS BIGINT) AS row,
  'Partition: ' || p || ' || Row ' || n || ' in range of ({"rowNum":' || lo || '} through {"rowNum":' || (lo + r) || '}]' AS string_value,
  replay AS replayed
FROM b, range(1, partitions + 1) x(p), range(lo + 1, lo + r + 1) y(n) WHERE lo IS NOT NULL
"""

ABORTED_BATCH_RERUN_SQL = "WITH g AS (" + BATCH_GENERATOR_SQL + "),\ns AS (" + JOB_COMMIT_SUMMARY_SQL + """)
SELECT job_id AS failed_job_id, job_id || '-again' AS job_id, partition - 1 AS partition_id, '[' || string_value || ']' AS row_text
FROM s JOIN sink_jobs j USING (job_id) JOIN g USING (config_id) WHERE s.kind = 'batch' AND s.status = 'aborted'
"""
