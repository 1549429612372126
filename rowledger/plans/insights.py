"""Jobs that learn from the ledger: abort risk, latency forecasts, typed row fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowledger.functions.text import ABORT_MARKER
from rowledger.operators import trace_audits as ta
from rowledger.operators.row_fields import parse_fields
from rowledger.operators.trace import committed_trace
from rowledger.tables import read_table

# Share of jobs held out from training, chosen by a hash of the job id so every
# attempt of a job lands on the same side.
HOLDOUT_BUCKETS = 5
FORECAST_WINDOW = 5


def attempt_features(trace: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """One row per task attempt with its job kind, mode, size, attempt number and outcome."""
    attempts = (
        trace.where(F.col("task_token").isNotNull())
        .groupBy("job_id", "epoch_id", "partition_id", "attempt_number", "task_token")
        .agg(
            F.count(F.when(F.col("row_text") != ABORT_MARKER, 1)).alias("rows"),
            F.max((F.col("row_text") == ABORT_MARKER).cast("int")).alias("aborted"),
        )
    )
    jobs = sink_jobs.select("job_id", "kind", F.lower(F.trim("mode")).alias("mode"))
    return attempts.join(jobs, "job_id", "left").select(
        "*",
        F.coalesce("kind", F.lit("unknown")).alias("kind_f"),
        F.coalesce("mode", F.lit("unknown")).alias("mode_f"),
        F.log1p("rows").alias("log_rows"),
        F.col("attempt_number").cast("double").alias("attempt_f"),
        F.when(F.pmod(F.xxhash64("job_id"), F.lit(HOLDOUT_BUCKETS)) == 0, "test").otherwise("train").alias("split"),
    )


def task_abort_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every task attempt's risk of aborting with a logistic regression.

    Features: job kind and mode (one-hot), log of the attempt's row count and
    its attempt number. The model is fit on the training jobs with classes
    weighted to balance the rare aborts, and scores all attempts; the ``split``
    column tells which attempts were held out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    data = attempt_features(read_table(spark, data_dir, "trace_rows"), read_table(spark, data_dir, "sink_jobs"))
    data = data.withColumn("label", F.col("aborted").cast("double"))
    train = data.where(F.col("split") == "train")
    rate = train.agg(F.avg("label").alias("r")).collect()[0]["r"] or 0.0
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    weight = F.when(F.col("label") == 1, 0.5 / rate).otherwise(0.5 / (1 - rate))
    stages = [
        StringIndexer(inputCols=["kind_f", "mode_f"], outputCols=["kind_i", "mode_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_i", "mode_i"], outputCols=["kind_v", "mode_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["kind_v", "mode_v", "log_rows", "attempt_f"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("w", weight))
    scored = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    prob = vector_to_array("probability")[1]
    return scored.select(
        "job_id",
        "epoch_id",
        "partition_id",
        "attempt_number",
        "task_token",
        F.col("kind_f").alias("kind"),
        F.col("mode_f").alias("mode"),
        "rows",
        (F.col("aborted") == 1).alias("aborted"),
        prob.alias("abort_probability"),
        (prob >= 0.5).alias("predicted_abort"),
        "split",
    )


def epoch_latency_forecast(spark: SparkSession, data_dir: str, window: int = FORECAST_WINDOW) -> DataFrame:
    """Per streaming job: the next epoch's commit latency forecast from its recent epochs.

    The forecast is the mean latency of the job's last ``window`` epochs. The
    same rule applied one step ahead over the job's history gives the backtest
    error. A job is flagged slow when its forecast exceeds the 90th percentile
    of all epoch latencies.
    """
    lat = ta.epoch_latency(read_table(spark, data_dir, "trace_rows"), read_table(spark, data_dir, "commit_receipts"))
    w = Window.partitionBy("job_id").orderBy("epoch_id")
    history = lat.select(
        "job_id",
        "epoch_id",
        "latency_seconds",
        F.avg("latency_seconds").over(w.rowsBetween(-window, -1)).alias("one_step"),
        F.avg("latency_seconds").over(w.rowsBetween(-(window - 1), 0)).alias("next_forecast"),
        F.row_number().over(w.orderBy(F.desc("epoch_id"))).alias("from_last"),
    )
    per_job = history.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max("epoch_id").alias("last_epoch_id"),
        F.max_by("latency_seconds", "epoch_id").alias("last_latency_seconds"),
        F.max_by("next_forecast", "epoch_id").alias("forecast_latency_seconds"),
        F.avg(F.abs(F.col("latency_seconds") - F.col("one_step"))).alias("backtest_mae_seconds"),
    )
    p90 = lat.agg(F.percentile_approx("latency_seconds", 0.9, 10000).alias("p90"))
    # p90 is a single row; tag both sides with a constant key to attach it.
    one = F.lit(1).alias("_k")
    return per_job.select("*", one).join(F.broadcast(p90.select("*", one)), "_k").select(
        "job_id",
        "epochs",
        "last_epoch_id",
        "last_latency_seconds",
        "forecast_latency_seconds",
        "backtest_mae_seconds",
        (F.col("forecast_latency_seconds") > F.col("p90")).alias("slow"),
    )


def trace_row_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed trace lines turned back into typed fields by their job's input schema."""
    trace = committed_trace(read_table(spark, data_dir, "trace_rows"), read_table(spark, data_dir, "commit_receipts"), by_token=True)
    return parse_fields(trace, read_table(spark, data_dir, "sink_jobs"))
