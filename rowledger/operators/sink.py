"""The diagnostic sink as a library: write any DataFrame through it and read back.

:func:`write_trace` renders every row as ``[v1,v2,...]`` in the JVM (Spark's own
casts, nulls as ``null``) and leaves the lines and receipts of the ``trace``
format, one writer task per input partition. :func:`stream_trace` does the same for a streaming
DataFrame in any output mode. :func:`read_trace` and :func:`read_receipts`
return the sink's tables as DataFrames; ``committed_only=True`` keeps the lines
that a commit counted, by a join with the receipts, so no data row passes
through the driver.

Save and output modes are recorded with every receipt and change nothing else:
the sink's tables are append-only, so every mode is accepted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowledger.functions.text import render_row_text
from rowledger.operators.trace import committed_trace
from rowledger.sources.formats import check_job_id, check_unused, epoch_writer, register

SAVE_MODES = {"append": "Append", "overwrite": "Overwrite", "errorifexists": "ErrorIfExists",
              "error": "ErrorIfExists", "default": "ErrorIfExists", "ignore": "Ignore"}
OUTPUT_MODES = {"append": "Append", "complete": "Complete", "update": "Update"}

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("epoch_id", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("task_token", T.StringType()),
        T.StructField("row_text", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("job_id", T.StringType()),
    ]
)

RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("epoch_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("task_token", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("job_id", T.StringType()),
    ]
)

TRACE_COLUMNS = ["job_id", "epoch_id", "partition_id", "attempt_number", "task_token", "row_text", "written_at"]
RECEIPT_COLUMNS = ["job_id", "epoch_id", "mode", "status", "partition_id", "attempt_number",
                   "task_token", "row_count", "reported_at"]


def _ensure_registered(spark: SparkSession) -> None:
    register(spark)


def rendered(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``df`` as one ``row_text`` column, partitioning unchanged."""
    return df.select(render_row_text(df, columns).alias("row_text"))


def write_trace(
    df: DataFrame,
    path: str | None,
    mode: str = "ErrorIfExists",
    job_id: str | None = None,
    columns: Sequence[str] | None = None,
    epoch_id: int | None = None,
) -> str:
    """Write ``df`` through the trace sink as one job; returns the job id.

    ``mode`` is any save mode (``Append``, ``Overwrite``, ``ErrorIfExists``,
    ``Ignore``); it is recorded on the receipts. The rows are written by one
    task per partition of ``df``. If the job fails, its receipts say
    ``aborted`` and the exception is raised again.
    """
    label = SAVE_MODES.get(mode.strip().lower()) if mode else None
    if label is None:
        raise ValueError(f"unknown save mode {mode!r}")
    spark = df.sparkSession
    _ensure_registered(spark)
    job = job_id or str(uuid.uuid4())
    options = {"rendered": "true", "mode": label, "job_id": check_job_id(job)}
    if path:
        options["path"] = path
        if epoch_id is None:
            check_unused(path, job)
    epoch_writer(spark, options)(rendered(df, columns), epoch_id)
    return job


def stream_job_id(checkpoint: str) -> str:
    """The job id of a streaming query: stable for the life of its checkpoint."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, checkpoint.rstrip("/")))


def stream_trace(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    output_mode: str = "append",
    columns: Sequence[str] | None = None,
    query_name: str | None = None,
    job_id: str | None = None,
    **trigger,
) -> StreamingQuery:
    """Start a streaming query that writes ``df`` through the trace sink.

    Lines and receipts carry ``job_id`` (by default derived from the checkpoint
    location, so every run of the query, and an epoch whose tasks all failed,
    record the same id) and the micro-batch id as ``epoch_id``. ``trigger``
    takes the keyword arguments of ``DataStreamWriter.trigger``.
    """
    label = OUTPUT_MODES.get(output_mode.strip().lower())
    if label is None:
        raise ValueError(f"unknown output mode {output_mode!r}")
    spark = df.sparkSession
    _ensure_registered(spark)
    job = job_id or stream_job_id(checkpoint)
    if "continuous" in trigger:
        return _console_trace(df, job, checkpoint, label, columns, query_name, trigger)
    writer = rendered(df, columns).writeStream.outputMode(label.lower()).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    options = {"rendered": "true", "mode": label, "job_id": check_job_id(job)}
    if path:
        options["path"] = path
    return writer.foreachBatch(epoch_writer(spark, options)).start()


def _console_trace(df, job, checkpoint, label, columns, query_name, trigger) -> StreamingQuery:
    """Trace lines of a continuous-trigger query, printed by Spark's console sink.

    Under a continuous trigger Python writers cannot commit, so lines are built
    in the JVM and printed; they carry the job and writer partition, but no
    attempt number or receipts (run the query with a processing-time trigger
    for those).
    """
    line = F.concat(
        F.lit(f"JobId: {job} | Partition: "),
        F.spark_partition_id().cast("string"),
        F.lit(" | *** "),
        render_row_text(df, columns),
        F.lit(" ***"),
    )
    writer = (
        df.select(line.alias("line"))
        .writeStream.format("console")
        .outputMode(label.lower())
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _read(spark: SparkSession, folder: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """One of the sink's tables; empty if the sink has written only the other, an error if it has written none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path) and files.exists(path.getParent()):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", folder).parquet(folder).select(*columns)


def read_receipts(spark: SparkSession, path: str, latest_commit_only: bool = True) -> DataFrame:
    """The sink's receipts: one row per task receipt of every job or epoch commit/abort.

    A repeated commit of an epoch adds a newer set of committed receipts; by
    default only the latest committed set per (job, epoch) is returned, so a
    commit applied twice counts once. Aborted receipts are always returned.
    """
    receipts = _read(spark, f"{path.rstrip('/')}/receipts", RECEIPTS_SCHEMA, RECEIPT_COLUMNS)
    if not latest_commit_only:
        return receipts
    committed = receipts.where(F.col("status") == "committed")
    latest = committed.groupBy("job_id", "epoch_id").agg(F.max("reported_at").alias("_latest"))
    keep = (
        committed.alias("c")
        .join(
            latest.alias("l"),
            (F.col("c.job_id") == F.col("l.job_id"))
            & F.col("c.epoch_id").eqNullSafe(F.col("l.epoch_id"))
            & (F.col("c.reported_at") == F.col("l._latest")),
        )
        .select(*[F.col(f"c.{c}") for c in RECEIPT_COLUMNS])
    )
    return keep.unionByName(receipts.where(F.col("status") != "committed"))


def read_trace(spark: SparkSession, path: str, committed_only: bool = False) -> DataFrame:
    """The sink's trace lines; with ``committed_only`` only the lines a commit counted."""
    trace = _read(spark, f"{path.rstrip('/')}/trace", TRACE_SCHEMA, TRACE_COLUMNS)
    if not committed_only:
        return trace
    return committed_trace(trace, read_receipts(spark, path), distinct=False)
