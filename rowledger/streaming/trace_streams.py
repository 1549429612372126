"""Streaming jobs that read the ledger tables as file streams.

Each job reads a table folder as a Parquet file stream with the table's
declared schema, keeps its aggregation state in a checkpoint, and writes every
micro-batch's result with ``foreachBatch`` into a Parquet table (never into
driver memory). A job returns its final table once all available input is
processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.operators.landed import generator_rows_by_checkpoint
from rowledger.session import fresh_folder
from rowledger.tables import SCHEMAS, latest_version, read_table, stream_path, version_folder


# Input tasks sort their lines to merge sessions early; a small share of the input each keeps these sorts small.
SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}
# Counts per minute within a watermark are few rows. Every trigger runs one task for each part of this state.
WINDOW_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


def _overwrite_each_batch(out: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def _append_each_batch(out: str):
    # Each epoch lands in its own folder, so a replayed epoch replaces its own
    # output instead of appending it twice.
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    return write


def _run(query) -> None:
    query.awaitTermination()


def _session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session like ``spark`` but for some settings, for one stream of its own."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def trace_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lines and distinct jobs per one-minute window of writing time.

    Streaming aggregations cannot count distinct values, so the stream keeps
    counts per (minute, job) in complete mode, and the final table rolls them
    up per minute: its row count is the sum, its job count the number of
    (minute, job) groups.
    """
    out = fresh_folder(spark, "throughput")
    lines = table_stream(spark, data_dir, "trace_rows").where(F.col("written_at").isNotNull())
    per_job = lines.groupBy(F.window("written_at", "1 minute").alias("w"), "job_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    _run(
        per_job.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(out))
        .option("checkpointLocation", fresh_folder(spark, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    state = spark.read.parquet(out)
    return state.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("jobs")
    )


def trace_write_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Per job, sessions of trace writing separated by pauses longer than the gap.

    A line at most ``gap_seconds`` after the previous line of its job continues
    the session; the session ends ``gap_seconds`` after its last line. Every input
    task merges the sessions of its own lines first, so a job with a large share
    of the lines sends few rows to the task that keeps its sessions.
    """
    out = fresh_folder(spark, "sessions")
    lines = table_stream(_session_with(spark, SESSION_SETTINGS), data_dir, "trace_rows").where(F.col("written_at").isNotNull())
    sessions = lines.groupBy("job_id", F.session_window("written_at", f"{gap_seconds} seconds").alias("s")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    _run(
        sessions.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(out))
        .option("checkpointLocation", fresh_folder(spark, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(out).select(
        "job_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "rows"
    )


def watermarked_throughput(
    spark: SparkSession, data_dir: str, watermark: str = "10 minutes", files_per_trigger: int | None = 1
) -> DataFrame:
    """Per-minute trace counts emitted as windows close; lines later than the watermark are dropped.

    Append mode: a window's count is written once, when the watermark (the
    latest writing time seen minus ``watermark``) passes the window's end, and
    lines arriving after that are not counted. Windows still open when the input
    ends are not emitted.
    """
    out = fresh_folder(spark, "watermarked")
    lines = table_stream(_session_with(spark, WINDOW_SETTINGS), data_dir, "trace_rows", files_per_trigger).where(F.col("written_at").isNotNull())
    counts = (
        lines.withWatermark("written_at", watermark)
        .groupBy(F.window("written_at", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    )
    _run(
        counts.writeStream.outputMode("append")
        .foreachBatch(_append_each_batch(out))
        .option("checkpointLocation", fresh_folder(spark, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        return spark.read.parquet(out).select("window_start", "window_end", "rows")
    except Exception as exc:  # no window closed: no output folder
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, rows bigint")


PROGRESS_COLUMNS = ["checkpoint", "partition", "last_row", "updated_at"]


def merge_progress(current: DataFrame | None, batch_progress: DataFrame) -> DataFrame:
    """Merge one batch's progress into the table: the greater row wins; equal rows keep the later time."""
    both = batch_progress if current is None else current.select(*PROGRESS_COLUMNS).unionByName(batch_progress)
    best = both.groupBy("checkpoint", "partition").agg(F.max("last_row").alias("best"))
    return (
        both.join(best, ["checkpoint", "partition"])
        .where(F.col("last_row") == F.col("best"))
        .groupBy("checkpoint", "partition")
        .agg(F.max("last_row").alias("last_row"), F.max("updated_at").alias("updated_at"))
    )


def batch_progress(rows: DataFrame) -> DataFrame:
    """Per (checkpoint, partition) of a batch of parsed rows: last row and when it landed."""
    best = rows.groupBy("checkpoint", "partition").agg(F.max("row").alias("last_row"))
    return (
        rows.join(best, ["checkpoint", "partition"])
        .where(F.col("row") == F.col("last_row"))
        .groupBy("checkpoint", "partition")
        .agg(F.max("last_row").alias("last_row"), F.max("landed_at").alias("updated_at"))
    )


def progress_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep a per-partition progress table current while landed rows stream in.

    Each micro-batch is merged into the table keyed by (checkpoint, partition).
    Version ``n`` of the table is computed from the newest version before ``n``
    and batch ``n`` and written to its own folder, so a replayed batch rewrites
    the same version and leaves the table unchanged.
    """
    base = table_dir or fresh_folder(spark, "progress")
    jobs = read_table(spark, data_dir, "sink_jobs")

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        previous = latest_version(session, base, before=epoch)[1]
        parsed = generator_rows_by_checkpoint(batch, jobs)
        merged = merge_progress(previous, batch_progress(parsed))
        merged.write.mode("overwrite").parquet(version_folder(base, epoch))

    _run(
        table_stream(spark, data_dir, "stream_rows")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{base}/checkpoint")  # a later run goes on where this one ends
        .trigger(availableNow=True)
        .start()
    )
    final = latest_version(spark, base)[1]
    if final is None:
        return spark.createDataFrame([], "checkpoint string, partition int, last_row bigint, updated_at timestamp")
    return final.select(*PROGRESS_COLUMNS)


# Reference SQL (DuckDB dialect).

TRACE_THROUGHPUT_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, written_at) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, written_at) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS rows, count(DISTINCT job_id) AS jobs
FROM trace_rows WHERE written_at IS NOT NULL GROUP BY ALL
"""

TRACE_WRITE_SESSIONS_SQL = """
WITH t AS (SELECT job_id, written_at FROM trace_rows WHERE written_at IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(written_at) OVER w IS NULL
                       OR written_at - lag(written_at) OVER w > INTERVAL 300 SECOND THEN 1 ELSE 0 END AS new_s
      FROM t WINDOW w AS (PARTITION BY job_id ORDER BY written_at)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY job_id ORDER BY written_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT job_id, min(written_at) AS session_start, max(written_at) + INTERVAL 300 SECOND AS session_end,
       count(*) AS rows
FROM s GROUP BY job_id, sid
"""

PROGRESS_UPSERT_SQL = """
WITH p AS (
  SELECT s.*, j.checkpoint,
    CASE WHEN regexp_full_match(string_value, 'Partition: ([0-9]+) \\|\\| Row (-?[0-9]+) in range of \\(\\{"rowNum":([0-9]+)\\} through \\{"rowNum":([0-9]+)\\}\\]')
           OR regexp_full_match(string_value, 'Partition: ([0-9]+) \\|\\| Row (-?[0-9]+) in range of (-?[0-9]+) and ([0-9]+)')
         THEN true ELSE false END AS ok
  FROM stream_rows s JOIN sink_jobs j USING (job_id) WHERE j.checkpoint IS NOT NULL
),
g AS (SELECT checkpoint, TRY_CAST(regexp_extract(string_value, '^Partition: ([0-9]+) ', 1) AS INTEGER) AS partition,
        TRY_CAST(regexp_extract(string_value, ' Row (-?[0-9]+) in range', 1) AS BIGINT) AS row, landed_at
      FROM p WHERE ok),
m AS (SELECT checkpoint, partition, max(row) AS last_row FROM g GROUP BY ALL)
SELECT m.checkpoint, m.partition, m.last_row, max(g.landed_at) AS updated_at
FROM m JOIN g ON g.checkpoint = m.checkpoint AND g.partition = m.partition AND g.row = m.last_row
GROUP BY ALL
"""
