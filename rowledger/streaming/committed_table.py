"""A table of committed rows, kept current while trace lines and receipts arrive as two streams.

Lines and receipts are filed as they come, each under its streaming epoch. An arrival can change
which lines of an epoch count, and even which of several runs won it. So each batch names the
epochs that it touches, and these are worked out anew from all that has arrived for them. The
new state of these epochs is one more version in the table; readers take the latest version of each
epoch. Nothing is updated in place, and a batch that runs again writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.operators.trace import committed_trace, norm_status
from rowledger.session import fresh_folder
from rowledger.streaming.trace_streams import table_stream
from rowledger.tables import SCHEMAS, read_table

EPOCH = ["checkpoint", "epoch_id"]


def committed_rows(lines: DataFrame, receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Committed lines of streaming queries, each epoch from the run that committed it first.

    ``runs`` holds ``job_id`` and ``checkpoint``. Of runs that committed an epoch at the same time, the
    one with the least id counts.
    """
    counted = committed_trace(lines.where("epoch_id is not null"), receipts).join(runs, "job_id")
    first = receipts.where(norm_status() == "committed").groupBy("job_id", "epoch_id").agg(F.min("reported_at").alias("at"))
    with_lines = counted.select(*EPOCH, "job_id").distinct().join(first, ["job_id", "epoch_id"])
    winners = with_lines.groupBy(*EPOCH).agg(F.min(F.struct("at", "job_id"))["job_id"].alias("job_id"))
    return counted.join(winners, [*EPOCH, "job_id"], "left_semi").select(*EPOCH, "job_id", "partition_id", "row_text", "written_at")


def read_committed(spark: SparkSession, folder: str) -> DataFrame:
    """The table's rows: those of the latest version of each epoch."""
    touched = spark.read.parquet(f"{folder}/touched")
    latest = touched.groupBy(*EPOCH).agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{folder}/rows").join(latest, [*EPOCH, "version"], "left_semi").drop("version")


def follow_commits(lines: DataFrame, receipts: DataFrame, runs: DataFrame, folder: str, **trigger) -> None:
    """Keep the table in ``folder`` current from two streams until ``trigger`` ends the query.

    Started again on the same folder, it goes on where it stopped. Lines and receipts may come in any order,
    however late. Those of unknown runs, runs without a checkpoint, or without an epoch are left out.
    """
    spark = lines.sparkSession
    columns = {"lines": SCHEMAS["trace_rows"].fieldNames(), "receipts": SCHEMAS["commit_receipts"].fieldNames()}
    arrivals = lines.withColumn("kind", F.lit("lines")).unionByName(receipts.withColumn("kind", F.lit("receipts")), True)

    def arrived(kind: str, touched: DataFrame) -> DataFrame:
        """All that has arrived for some epochs, in this batch or before."""
        return spark.read.parquet(f"{folder}/arrived").where(F.col("kind") == kind).join(touched, EPOCH, "left_semi")

    def update(batch: DataFrame, version: int) -> None:
        # Filed in one pass, so no task holds its share of the batch.
        own = batch.where("epoch_id is not null").join(runs, "job_id")
        own.write.mode("overwrite").parquet(f"{folder}/arrived/version={version}")
        keys = spark.read.parquet(f"{folder}/arrived/version={version}").select(*EPOCH)
        keys.distinct().write.mode("overwrite").parquet(f"{folder}/touched/version={version}")
        touched = spark.read.parquet(f"{folder}/touched/version={version}")
        found = [arrived(kind, touched).select(*names) for kind, names in columns.items()]
        committed_rows(*found, runs).write.mode("overwrite").parquet(f"{folder}/rows/version={version}")

    stream = arrivals.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/checkpoint")
    stream.trigger(**trigger).start().awaitTermination()


def committed_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed rows of all streaming queries, each epoch once, from the trace and the receipts as streams."""
    folder = fresh_folder(spark, "committed")
    runs = read_table(spark, data_dir, "sink_jobs").where("checkpoint is not null").select("job_id", "checkpoint")
    follow_commits(*[table_stream(spark, data_dir, name) for name in ("trace_rows", "commit_receipts")], runs, folder, availableNow=True)
    return read_committed(spark, folder)


# Reference SQL (DuckDB dialect).

COMMITTED_STREAM_TABLE_SQL = """
WITH ct AS (
  SELECT DISTINCT t.* FROM trace_rows t
  WHERE t.row_text <> '>>> ABORTED <<<' AND EXISTS (
    SELECT 1 FROM commit_receipts c WHERE c.job_id = t.job_id AND c.epoch_id = t.epoch_id
      AND c.task_token = t.task_token AND lower(trim(c.status)) = 'committed')
),
own AS (SELECT j.checkpoint, ct.* FROM ct JOIN sink_jobs j USING (job_id) WHERE j.checkpoint IS NOT NULL),
first AS (SELECT job_id, epoch_id, min(reported_at) AS committed_at FROM commit_receipts WHERE lower(trim(status)) = 'committed' GROUP BY ALL),
winner AS (
  SELECT checkpoint, epoch_id, arg_min(job_id, (committed_at, job_id)) AS job_id
  FROM (SELECT DISTINCT checkpoint, epoch_id, job_id FROM own) JOIN first USING (job_id, epoch_id) GROUP BY ALL
)
SELECT checkpoint, epoch_id, job_id, partition_id, row_text, written_at FROM own JOIN winner USING (checkpoint, epoch_id, job_id)
"""
