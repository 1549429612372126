"""Jobs over the job register, the checkpoint logs and the landed stream rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.operators import checkpoints as ck
from rowledger.operators import configs as cfg
from rowledger.operators import jobs as jb
from rowledger.operators import landed as ld
from rowledger.plans.generators import READ_BY_FORMAT_SQL, resolved_configs
from rowledger.session import fresh_folder
from rowledger.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.log_with_checkpoint(read_table(spark, data_dir, "offset_log"), read_table(spark, data_dir, "sink_jobs"))


def mode_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs and runs by kind and by submitted mode."""
    return jb.mode_usage(read_table(spark, data_dir, "sink_jobs"))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's root run and restart depth."""
    return jb.run_lineage(read_table(spark, data_dir, "sink_jobs"))


def restart_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restarted run: seconds its query was down before the restart."""
    return jb.restart_downtime(read_table(spark, data_dir, "sink_jobs"))


def checkpoint_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streaming checkpoint: runs, start times, running, committed batches."""
    return jb.checkpoint_run_summary(read_table(spark, data_dir, "sink_jobs"), read_table(spark, data_dir, "offset_log"))


def commit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stalls: consecutive committed batches more than twelve seconds apart."""
    return ck.commit_gaps(read_table(spark, data_dir, "offset_log"))


def offset_log_compaction(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Compact the checkpoint logs to one row per query and batch, as a table.

    The compaction replaces the previous one in ``table_dir`` (a fresh folder
    under the shared scratch root by default).
    """
    out = table_dir or fresh_folder(spark, "offset-compaction")
    ck.compact(_logs(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unfinished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches planned but never committed."""
    return ck.unfinished(_logs(spark, data_dir))


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a restart of each micro-batch query would continue."""
    return ck.resume_positions(_logs(spark, data_dir), read_table(spark, data_dir, "sink_jobs"))


def continuous_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last committed offset of every source partition of every continuous query."""
    return ck.continuous_partition_offsets(_logs(spark, data_dir), read_table(spark, data_dir, "sink_jobs"))


def offset_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batch offsets that went backwards or were logged with two values."""
    return ck.offset_regressions(_logs(spark, data_dir), read_table(spark, data_dir, "sink_jobs"))


def stream_row_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row parsed into source, partition, row and range."""
    return ld.parse_rows(read_table(spark, data_dir, "stream_rows")).select(
        "job_id", "epoch_id", "source", "partition", "row", "range_lo", "range_hi"
    )


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and source partition: last row reached and distinct rows."""
    return ld.partition_progress(read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs"))


def landed_rows_dedup(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The exactly-once view of landed rows, written as a table."""
    out = table_dir or fresh_folder(spark, "landed-dedup")
    ld.dedup_landed(read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs")).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def stream_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of row numbers never landed, per query and source partition."""
    return ld.stream_gaps(read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs"))


def stream_replay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs landed by several runs, and whether they hold the same rows."""
    return ld.replay_consistency(read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs"))


def stalled_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of epochs in which a source partition did not advance while its query went on."""
    return ld.stalled_partitions(read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs"))


def epoch_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch at which each streaming query changed its pace most, and whether it became lastingly slower."""
    return ck.slowdowns(_logs(spark, data_dir))


def placeholder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder rows per streaming run."""
    return ld.placeholder_counts(read_table(spark, data_dir, "stream_rows"))


def rows_past_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous rows beyond the configured end."""
    return ld.rows_past_end(read_table(spark, data_dir, "stream_rows"))


def _file_sink_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Of micro-batch queries with a file sink and one valid load request: offset lines, committed batches, sizes."""
    jobs = read_table(spark, data_dir, "sink_jobs")
    logs = _logs(spark, data_dir)
    runs = jobs.where(F.col("checkpoint").isNotNull())
    eligible = (
        runs.groupBy("checkpoint")
        .agg(
            F.min((F.col("kind") == "microbatch") & (F.col("sink") == "files")).alias("all_files"),
            F.countDistinct("config_id").alias("configs"),
            F.max("config_id").alias("config_id"),
        )
        .where(F.col("all_files") & (F.col("configs") == 1))
    )
    valid = cfg.valid_configs(resolved_configs(spark, data_dir), "microbatch_source").select(
        "config_id", "partitions", "rows_per_partition"
    )
    sizes = eligible.join(valid, "config_id").select("checkpoint", "partitions", "rows_per_partition")
    committed = logs.where(F.col("log_kind") == "commits").select("checkpoint", "batch_id").distinct()
    return ck.offsets_lines(logs), committed, sizes


def exactly_once_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed micro-batches of file-sink queries: landed rows against the logged range."""
    offsets, committed, sizes = _file_sink_logs(spark, data_dir)
    landed, jobs = read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs")
    return ld.exactly_once_audit(offsets, committed, landed, jobs, sizes)


def landed_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every committed batch of file-sink queries from its logged range, into a table of its own.

    Lost rows are generated again (``restored``); repeated rows and rows that no
    range promises are left out.
    """
    landed, jobs = read_table(spark, data_dir, "stream_rows"), read_table(spark, data_dir, "sink_jobs")
    out = fresh_folder(spark, "repaired")
    ld.repaired_rows(ld.promised_batches(*_file_sink_logs(spark, data_dir)), landed, jobs).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect).

MODE_USAGE_SQL = "SELECT kind, lower(trim(mode)) AS mode, count(job_id) AS jobs FROM sink_jobs GROUP BY ALL"

RUN_LINEAGE_SQL = """
WITH RECURSIVE walk(job_id, cur, depth, seen, done, cyc) AS (
  SELECT job_id, job_id, 0, [job_id], false, false FROM sink_jobs
  UNION ALL
  SELECT w.job_id, p.job_id, w.depth + 1, list_append(w.seen, p.job_id), false, list_contains(w.seen, p.job_id)
  FROM walk w JOIN sink_jobs c ON c.job_id = w.cur JOIN sink_jobs p ON p.job_id = c.resumed_from
  WHERE NOT w.cyc
),
last AS (SELECT job_id, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(cyc) AS cyc FROM walk GROUP BY job_id)
SELECT job_id, CASE WHEN cyc THEN NULL ELSE cur END AS root_job_id,
       CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth
FROM last
"""

RESTART_DOWNTIME_SQL = """
SELECT r.job_id, r.checkpoint, r.resumed_from, p.stopped_at AS previous_stopped_at, r.started_at,
  (epoch_us(r.started_at) - epoch_us(p.stopped_at)) / 1e6 AS downtime_seconds
FROM sink_jobs r JOIN sink_jobs p ON p.job_id = r.resumed_from
"""

CHECKPOINT_RUN_SUMMARY_SQL = """
WITH r AS (SELECT * FROM sink_jobs WHERE checkpoint IS NOT NULL),
c AS (SELECT r.checkpoint, count(DISTINCT o.batch_id) AS cb FROM offset_log o JOIN r USING (job_id)
      WHERE lower(trim(o.log)) = 'commits' GROUP BY r.checkpoint)
SELECT checkpoint, CASE WHEN count(DISTINCT kind) > 1 THEN 'mixed' ELSE min(kind) END AS kind,
  count(DISTINCT job_id) AS runs, min(started_at) AS first_started_at, max(started_at) AS last_started_at,
  arg_max(stopped_at IS NULL, (started_at, job_id)) AS running, coalesce(max(c.cb), 0) AS committed_batches
FROM r LEFT JOIN c USING (checkpoint) GROUP BY checkpoint
"""

COMMIT_GAPS_SQL = """
WITH c AS (SELECT job_id, batch_id, min(logged_at) AS cat FROM offset_log WHERE lower(trim(log)) = 'commits' GROUP BY ALL),
o AS (SELECT job_id, batch_id, lag(batch_id) OVER w AS prev_batch_id,
        (epoch_us(cat) - epoch_us(lag(cat) OVER w)) / 1e6 AS gap_seconds
      FROM c WINDOW w AS (PARTITION BY job_id ORDER BY batch_id))
SELECT job_id, prev_batch_id, batch_id, gap_seconds FROM o WHERE gap_seconds > 12
"""

_LOGS = """
WITH lg AS (SELECT o.*, j.checkpoint, j.kind, j.sink, j.config_id, lower(trim(o.log)) AS lk
            FROM offset_log o JOIN sink_jobs j USING (job_id) WHERE j.checkpoint IS NOT NULL),
ol AS (SELECT checkpoint, batch_id, arg_max(offset_json, (logged_at, offset_json)) AS offset_json
       FROM lg WHERE lk = 'offsets' GROUP BY ALL)
"""

OFFSET_LOG_COMPACTION_SQL = _LOGS + """
SELECT b.checkpoint, b.batch_id, ol.offset_json, b.committed, b.first_logged_at, b.runs FROM (
  SELECT checkpoint, batch_id, bool_or(lk = 'commits') AS committed, min(logged_at) AS first_logged_at,
         count(DISTINCT job_id) AS runs FROM lg GROUP BY ALL) b
LEFT JOIN ol USING (checkpoint, batch_id)
"""

UNFINISHED_BATCHES_SQL = _LOGS + """
SELECT b.checkpoint, b.batch_id, ol.offset_json, b.planned_runs FROM (
  SELECT checkpoint, batch_id, count(*) FILTER (WHERE lk = 'commits') AS commits,
         count(DISTINCT CASE WHEN lk = 'offsets' THEN job_id END) AS planned_runs FROM lg GROUP BY ALL) b
JOIN ol USING (checkpoint, batch_id) WHERE b.commits = 0 AND b.planned_runs > 0
"""

RESUME_POSITIONS_SQL = _LOGS + r"""
, cps AS (SELECT DISTINCT checkpoint FROM sink_jobs WHERE checkpoint IS NOT NULL AND kind = 'microbatch'),
lastc AS (SELECT checkpoint, max(batch_id) AS last FROM lg WHERE lk = 'commits' GROUP BY checkpoint)
SELECT cps.checkpoint, coalesce(lastc.last + 1, 0) AS next_batch_id,
  EXISTS (SELECT 1 FROM ol WHERE ol.checkpoint = cps.checkpoint AND ol.batch_id = coalesce(lastc.last + 1, 0)) AS replay,
  CASE WHEN lastc.last IS NULL THEN 0
       ELSE (SELECT CASE WHEN regexp_full_match(offset_json, '\{"rowNum":(-?[0-9]+)\}')
                         THEN CAST(regexp_extract(offset_json, '(-?[0-9]+)', 1) AS BIGINT) END
             FROM ol WHERE ol.checkpoint = cps.checkpoint AND ol.batch_id = lastc.last) END AS resume_row_num
FROM cps LEFT JOIN lastc USING (checkpoint)
"""

CONTINUOUS_PARTITION_OFFSETS_SQL = _LOGS + """
, cps AS (SELECT DISTINCT checkpoint FROM sink_jobs WHERE checkpoint IS NOT NULL AND kind = 'continuous'),
lastc AS (SELECT checkpoint, max(batch_id) AS batch_id FROM lg WHERE lk = 'commits'
          AND checkpoint IN (SELECT checkpoint FROM cps) GROUP BY checkpoint),
e AS (SELECT ol.checkpoint, ol.batch_id,
        unnest(from_json(ol.offset_json, '{"partitionOffsets":[{"partition":"BIGINT","offset":"BIGINT"}]}').partitionOffsets) AS x
      FROM ol JOIN lastc USING (checkpoint, batch_id))
SELECT checkpoint, batch_id, CAST(x.partition AS INTEGER) AS partition, x."offset" AS "offset" FROM e
"""

OFFSET_REGRESSIONS_SQL = r"""
WITH lg AS (SELECT o.*, j.checkpoint, lower(trim(o.log)) AS lk
            FROM offset_log o JOIN sink_jobs j USING (job_id) WHERE j.checkpoint IS NOT NULL),
cps AS (SELECT DISTINCT checkpoint FROM sink_jobs WHERE checkpoint IS NOT NULL AND kind = 'microbatch'),
r AS (SELECT checkpoint, batch_id, logged_at, offset_json,
        CAST(regexp_extract(offset_json, '^\{"rowNum":(-?[0-9]+)\}$', 1) AS BIGINT) AS n
      FROM lg WHERE lk = 'offsets' AND regexp_full_match(offset_json, '\{"rowNum":(-?[0-9]+)\}')
        AND checkpoint IN (SELECT checkpoint FROM cps)),
b AS (SELECT checkpoint, batch_id, arg_max(n, (logged_at, offset_json)) AS row_num, count(DISTINCT n) AS vals
      FROM r GROUP BY ALL),
o AS (SELECT *, lag(row_num) OVER (PARTITION BY checkpoint ORDER BY batch_id) AS prev FROM b)
SELECT checkpoint, batch_id, 'conflict' AS issue, row_num, CAST(NULL AS BIGINT) AS prev_row_num FROM b WHERE vals > 1
UNION ALL
SELECT checkpoint, batch_id, 'regression', row_num, prev FROM o WHERE prev IS NOT NULL AND row_num <= prev
"""

_PARSE = r"""
WITH p AS (
  SELECT *,
    regexp_full_match(string_value, 'Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of \(\{"rowNum":([0-9]+)\} through \{"rowNum":([0-9]+)\}\]') AS is_m,
    regexp_full_match(string_value, 'Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of (-?[0-9]+) and ([0-9]+)') AS is_c
  FROM stream_rows
),
parsed AS (
  SELECT job_id, epoch_id, landed_at, string_value,
    CASE WHEN is_m THEN 'microbatch' WHEN is_c THEN 'continuous'
         WHEN string_value IN ('<empty>', '<Empty result>') THEN 'placeholder' ELSE 'other' END AS source,
    CASE WHEN is_m THEN TRY_CAST(regexp_extract(string_value, '^Partition: ([0-9]+) ', 1) AS INTEGER)
         WHEN is_c THEN TRY_CAST(regexp_extract(string_value, '^Partition: ([0-9]+) ', 1) AS INTEGER) END AS partition,
    CASE WHEN is_m OR is_c THEN TRY_CAST(regexp_extract(string_value, ' Row (-?[0-9]+) in range', 1) AS BIGINT) END AS row,
    CASE WHEN is_m THEN TRY_CAST(regexp_extract(string_value, '\(\{"rowNum":([0-9]+)\}', 1) AS BIGINT)
         WHEN is_c THEN TRY_CAST(regexp_extract(string_value, 'in range of (-?[0-9]+) and', 1) AS BIGINT) END AS range_lo,
    CASE WHEN is_m THEN TRY_CAST(regexp_extract(string_value, 'through \{"rowNum":([0-9]+)\}\]$', 1) AS BIGINT)
         WHEN is_c THEN TRY_CAST(regexp_extract(string_value, ' and ([0-9]+)$', 1) AS BIGINT) END AS range_hi
  FROM p
),
gen AS (SELECT parsed.*, j.checkpoint FROM parsed JOIN sink_jobs j USING (job_id)
        WHERE source IN ('microbatch', 'continuous') AND j.checkpoint IS NOT NULL)
"""

STREAM_ROW_PARSE_SQL = _PARSE + "SELECT job_id, epoch_id, source, partition, row, range_lo, range_hi FROM parsed"

PARTITION_PROGRESS_SQL = _PARSE + """
SELECT checkpoint, partition, max(row) AS last_row, count(DISTINCT row) AS distinct_rows FROM gen GROUP BY ALL
"""

LANDED_ROWS_DEDUP_SQL = _PARSE + """
SELECT checkpoint, partition, row,
  arg_min(job_id, (landed_at, string_value, epoch_id, job_id)) AS job_id,
  arg_min(epoch_id, (landed_at, string_value, epoch_id, job_id)) AS epoch_id,
  arg_min(string_value, (landed_at, string_value, epoch_id, job_id)) AS string_value,
  min(landed_at) AS landed_at
FROM gen GROUP BY ALL
"""

STREAM_GAP_REPORT_SQL = _PARSE + """
, d AS (SELECT DISTINCT checkpoint, partition, row FROM gen),
o AS (SELECT *, lag(row) OVER (PARTITION BY checkpoint, partition ORDER BY row) AS prev FROM d)
SELECT checkpoint, partition, prev + 1 AS gap_from, row - 1 AS gap_to, row - prev - 1 AS missing
FROM o WHERE row - prev > 1
"""

STREAM_REPLAY_CONSISTENCY_SQL = """
WITH r AS (SELECT DISTINCT j.checkpoint, s.epoch_id, s.job_id, s.string_value
           FROM stream_rows s JOIN sink_jobs j USING (job_id) WHERE j.checkpoint IS NOT NULL),
sets AS (SELECT checkpoint, epoch_id, job_id, list_sort(list(string_value)) AS vals FROM r GROUP BY ALL)
SELECT checkpoint, epoch_id, count(*) AS runs, count(DISTINCT vals) = 1 AS identical
FROM sets GROUP BY ALL HAVING count(*) > 1
"""

PLACEHOLDER_ROWS_SQL = """
SELECT job_id, count(*) FILTER (WHERE string_value IN ('<empty>', '<Empty result>')) AS placeholders,
  count(*) AS landed FROM stream_rows GROUP BY job_id
HAVING count(*) FILTER (WHERE string_value IN ('<empty>', '<Empty result>')) > 0
"""

ROWS_PAST_END_SQL = _PARSE + """
SELECT job_id, partition, row, min(range_hi) AS end_at FROM parsed
WHERE source = 'continuous' AND row > range_hi GROUP BY ALL
"""

EXACTLY_ONCE_AUDIT_SQL = _PARSE + ", rbf AS (" + READ_BY_FORMAT_SQL + r"""),
lg AS (SELECT o.*, j.checkpoint, lower(trim(o.log)) AS lk
       FROM offset_log o JOIN sink_jobs j USING (job_id) WHERE j.checkpoint IS NOT NULL),
ol AS (SELECT checkpoint, batch_id, arg_max(offset_json, (logged_at, offset_json)) AS offset_json
       FROM lg WHERE lk = 'offsets' GROUP BY ALL),
elig AS (SELECT checkpoint, max(config_id) AS config_id FROM sink_jobs WHERE checkpoint IS NOT NULL
         GROUP BY checkpoint HAVING bool_and(kind = 'microbatch' AND sink = 'files') AND count(DISTINCT config_id) = 1),
sz AS (SELECT e.checkpoint, r.partitions AS np, r.rows_per_partition AS nr
       FROM elig e JOIN rbf r ON r.config_id = e.config_id AND r.role = 'microbatch_source' AND r.valid),
cb AS (SELECT DISTINCT checkpoint, batch_id FROM lg WHERE lk = 'commits'),
b AS (SELECT cb.checkpoint, cb.batch_id, np, nr,
        CAST(regexp_extract(ol.offset_json, '^\{"rowNum":(-?[0-9]+)\}$', 1) AS BIGINT) AS hi
      FROM cb JOIN ol USING (checkpoint, batch_id) JOIN sz USING (checkpoint)
      WHERE regexp_full_match(ol.offset_json, '\{"rowNum":(-?[0-9]+)\}')),
ex AS (SELECT b.checkpoint, b.batch_id, xp, xn FROM b, range(1, np + 1) t(xp), range(hi - nr + 1, hi + 1) u(xn)),
land AS (SELECT g.checkpoint, g.epoch_id AS batch_id, g.partition AS lp, g.row AS ln FROM gen g),
dl AS (SELECT DISTINCT * FROM land)
SELECT b.checkpoint, b.batch_id, CAST(np AS BIGINT) * nr AS expected_rows,
  (SELECT count(*) FROM ex WHERE ex.checkpoint = b.checkpoint AND ex.batch_id = b.batch_id
     AND NOT EXISTS (SELECT 1 FROM dl WHERE dl.checkpoint = ex.checkpoint AND dl.batch_id = ex.batch_id
                     AND dl.lp = ex.xp AND dl.ln = ex.xn)) AS missing,
  (SELECT count(*) FROM dl WHERE dl.checkpoint = b.checkpoint AND dl.batch_id = b.batch_id
     AND NOT EXISTS (SELECT 1 FROM ex WHERE dl.checkpoint = ex.checkpoint AND dl.batch_id = ex.batch_id
                     AND dl.lp = ex.xp AND dl.ln = ex.xn)) AS extra,
  (SELECT count(*) FROM land WHERE land.checkpoint = b.checkpoint AND land.batch_id = b.batch_id)
  - (SELECT count(*) FROM dl WHERE dl.checkpoint = b.checkpoint AND dl.batch_id = b.batch_id) AS repeated
FROM b
"""

STALLED_PARTITIONS_SQL = _PARSE + """
, seen AS (SELECT checkpoint, partition, epoch_id, max(row) AS row FROM gen GROUP BY ALL),
grid AS (
  SELECT e.checkpoint, p.partition, e.epoch_id, s.row,
    max(s.row) OVER (PARTITION BY e.checkpoint, p.partition ORDER BY e.epoch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT DISTINCT checkpoint, epoch_id FROM seen) e
  JOIN (SELECT DISTINCT checkpoint, partition FROM seen) p USING (checkpoint)
  LEFT JOIN seen s ON s.checkpoint = e.checkpoint AND s.partition = p.partition AND s.epoch_id = e.epoch_id
),
steps AS (
  SELECT *, (row IS NOT NULL AND (before IS NULL OR row > before)) AS advances FROM grid
),
runs AS (
  SELECT *, sum(advances::INT) OVER (PARTITION BY checkpoint, partition ORDER BY epoch_id) AS run,
    sum(advances::INT) OVER (PARTITION BY checkpoint, partition) AS all_runs FROM steps
)
SELECT checkpoint, partition, min(epoch_id) AS from_epoch, max(epoch_id) AS to_epoch, count(*) AS epochs,
  min(before) AS last_row, run < min(all_runs) AS recovered
FROM runs WHERE NOT advances GROUP BY checkpoint, partition, run
"""
