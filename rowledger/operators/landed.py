"""Audits of rows that streaming runs landed in files (``stream_rows``).

Landed generator rows are parsed back into (partition, row, range) with
:func:`parse_generator_text`; placeholder and unparsable rows are kept apart.
Rows take the checkpoint of their run from the job register, because runs that
share a checkpoint are one streaming query, restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rowledger.functions.integers import idiv
from rowledger.functions.text import PLACEHOLDERS, microbatch_row_text, parse_generator_text
from rowledger.session import scratch_root
from rowledger.sources.sequence import expand_numbered_rows

# Row numbers per bucket when looking for gaps: bounds the rows one window
# partition sorts, so one huge source partition is split over many tasks.
GAP_BUCKET = 1 << 16


def parse_rows(stream_rows: DataFrame) -> DataFrame:
    """Every landed row with ``source, partition, row, range_lo, range_hi``."""
    parsed = stream_rows.select("*", parse_generator_text(F.col("string_value")).alias("_p"))
    return parsed.select(
        *stream_rows.columns,
        F.col("_p.source").alias("source"),
        F.col("_p.partition").alias("partition"),
        F.col("_p.row").alias("row"),
        F.col("_p.range_lo").alias("range_lo"),
        F.col("_p.range_hi").alias("range_hi"),
    )


def generator_rows_by_checkpoint(stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Parsed generator rows (both forms) with the checkpoint of their run."""
    runs = sink_jobs.where(F.col("checkpoint").isNotNull()).select("job_id", "checkpoint")
    rows = parse_rows(stream_rows).where(F.col("source").isin("microbatch", "continuous"))
    return rows.join(runs, "job_id")


def partition_progress(stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Per checkpoint and source partition: the last row reached and distinct rows seen."""
    return (
        generator_rows_by_checkpoint(stream_rows, sink_jobs)
        .groupBy("checkpoint", "partition")
        .agg(F.max("row").alias("last_row"), F.countDistinct("row").alias("distinct_rows"))
    )


def dedup_landed(stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Exactly-once view: per (checkpoint, partition, row) the first landed row.

    First means least ``landed_at``, then least text, then least epoch, then
    least run id, so the choice is deterministic even for rows landed at the
    same instant by two runs.
    """
    rows = generator_rows_by_checkpoint(stream_rows, sink_jobs)
    first = F.min_by(
        F.struct("job_id", "epoch_id", "string_value", "landed_at"),
        F.struct("landed_at", "string_value", "epoch_id", "job_id"),
    )
    return (
        rows.groupBy("checkpoint", "partition", "row")
        .agg(first.alias("f"))
        .select("checkpoint", "partition", "row", "f.job_id", "f.epoch_id", "f.string_value", "f.landed_at")
    )


def gap_runs(numbers: DataFrame, keys: list[str], value: str = "row") -> DataFrame:
    """Maximal runs of missing values between each key's least and greatest value.

    ``numbers`` holds ``keys`` and ``value``. Values are bucketed so each window
    sorts at most :data:`GAP_BUCKET` values; gaps inside a bucket come from a
    window over the bucket, gaps between buckets from a window over the small
    per-bucket summaries.
    """
    d = numbers.select(*keys, value).distinct().withColumn("_b", idiv(F.col(value), GAP_BUCKET))
    inner_w = Window.partitionBy(*keys, "_b").orderBy(value)
    inner = d.select(*keys, F.col(value).alias("v"), F.lag(value).over(inner_w).alias("prev"))
    inner_gaps = inner.where(F.col("v") - F.col("prev") > 1).select(
        *keys, (F.col("prev") + 1).alias("gap_from"), (F.col("v") - 1).alias("gap_to")
    )
    buckets = d.groupBy(*keys, "_b").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    outer_w = Window.partitionBy(*keys).orderBy("_b")
    outer = buckets.select(*keys, "lo", F.lag("hi").over(outer_w).alias("prev_hi"))
    outer_gaps = outer.where(F.col("lo") - F.col("prev_hi") > 1).select(
        *keys, (F.col("prev_hi") + 1).alias("gap_from"), (F.col("lo") - 1).alias("gap_to")
    )
    gaps = inner_gaps.unionByName(outer_gaps)
    return gaps.select(*keys, "gap_from", "gap_to", (F.col("gap_to") - F.col("gap_from") + 1).alias("missing"))


def stream_gaps(stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Runs of row numbers a streaming query never landed, per checkpoint and partition."""
    rows = generator_rows_by_checkpoint(stream_rows, sink_jobs)
    return gap_runs(rows, ["checkpoint", "partition"])


def stalled_partitions(stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Runs of successive epochs in which a source partition did not advance while its query landed rows.

    A partition advances in an epoch that holds a greater row number than all its earlier ones. Only these
    epochs are kept and numbered along the query's epochs, so a run is a jump between two numbers, whatever
    its length. Columns: ``checkpoint``, ``partition``, ``from_epoch``, ``to_epoch``, ``epochs`` (their
    number), ``last_row`` (null before the first row) and ``recovered``.
    """
    reached = generator_rows_by_checkpoint(stream_rows, sink_jobs).groupBy("checkpoint", "partition", "epoch_id").agg(F.max("row").alias("row"))
    in_order = Window.partitionBy("checkpoint").orderBy("epoch_id")
    epochs = reached.select("checkpoint", "epoch_id").distinct().withColumn("place", F.row_number().over(in_order))
    own = Window.partitionBy("checkpoint", "partition").orderBy("epoch_id")
    before = F.max("row").over(own.rowsBetween(Window.unboundedPreceding, -1))
    advances = reached.withColumn("_before", before).where("_before is null or row > _before").join(epochs, ["checkpoint", "epoch_id"])
    until = advances.select(
        "checkpoint", "partition", (F.coalesce(F.lag("place").over(own), F.lit(0)) + 1).alias("first"), (F.col("place") - 1).alias("last"),
        F.col("_before").alias("last_row"), F.lit(True).alias("recovered"),
    )
    ends = epochs.groupBy("checkpoint").agg(F.max("place").alias("last"))
    tails = advances.groupBy("checkpoint", "partition").agg(F.max("place").alias("_place"), F.max("row").alias("last_row")).join(ends, "checkpoint")
    after = tails.select("checkpoint", "partition", (F.col("_place") + 1).alias("first"), "last", "last_row", F.lit(False).alias("recovered"))
    runs = until.union(after).where("first <= last")
    starts = epochs.select("checkpoint", F.col("place").alias("first"), F.col("epoch_id").alias("from_epoch"))
    stops = epochs.select("checkpoint", F.col("place").alias("last"), F.col("epoch_id").alias("to_epoch"))
    return runs.join(starts, ["checkpoint", "first"]).join(stops, ["checkpoint", "last"]).select(
        "checkpoint", "partition", "from_epoch", "to_epoch", (F.col("last") - F.col("first") + 1).cast("long").alias("epochs"), "last_row", "recovered"
    )


def replay_consistency(stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Epochs landed by several runs of one query, and whether every run landed the same rows.

    Each run's distinct set is a subset of the union of all runs' sets, so the
    sets are identical exactly when every run's distinct count equals the
    union's distinct count; no set is ever collected.
    """
    runs = sink_jobs.where(F.col("checkpoint").isNotNull()).select("job_id", "checkpoint")
    rows = stream_rows.join(runs, "job_id").select("checkpoint", "epoch_id", "job_id", "string_value")
    per_run = rows.groupBy("checkpoint", "epoch_id", "job_id").agg(F.countDistinct("string_value").alias("n"))
    union = rows.groupBy("checkpoint", "epoch_id").agg(F.countDistinct("string_value").alias("u"))
    per_epoch = per_run.groupBy("checkpoint", "epoch_id").agg(
        F.count(F.lit(1)).alias("runs"), F.min("n").alias("min_n"), F.max("n").alias("max_n")
    )
    return (
        per_epoch.where(F.col("runs") > 1)
        .join(union, ["checkpoint", "epoch_id"])
        .select(
            "checkpoint",
            "epoch_id",
            "runs",
            ((F.col("min_n") == F.col("u")) & (F.col("max_n") == F.col("u"))).alias("identical"),
        )
    )


def placeholder_counts(stream_rows: DataFrame) -> DataFrame:
    """Per run with placeholders: how many placeholder rows and how many rows landed."""
    is_ph = F.col("string_value").isin(*PLACEHOLDERS)
    return (
        stream_rows.groupBy("job_id")
        .agg(F.count(F.when(is_ph, 1)).alias("placeholders"), F.count(F.lit(1)).alias("landed"))
        .where(F.col("placeholders") > 0)
    )


def rows_past_end(stream_rows: DataFrame) -> DataFrame:
    """Continuous-source rows beyond the end shown in their own text."""
    rows = parse_rows(stream_rows).where((F.col("source") == "continuous") & (F.col("row") > F.col("range_hi")))
    return rows.groupBy("job_id", "partition", "row").agg(F.min("range_hi").alias("end_at"))


def promised_batches(offset_lines: DataFrame, committed_batches: DataFrame, sizes: DataFrame) -> DataFrame:
    """Committed batches with the range their log promises: partitions 1 to ``P``, rows after ``lo`` up to ``hi``.

    Takes the same tables as :func:`exactly_once_audit`. Batches without a
    readable offset are left out.
    """
    from rowledger.operators.checkpoints import rownum

    return (
        committed_batches.join(offset_lines, ["checkpoint", "batch_id"])
        .join(sizes, "checkpoint")
        .select(
            "checkpoint",
            "batch_id",
            F.col("partitions").cast("bigint").alias("P"),
            F.col("rows_per_partition").cast("bigint").alias("R"),
            rownum(F.col("offset_json")).alias("hi"),
        )
        .where(F.col("hi").isNotNull())
        .withColumn("lo", F.col("hi") - F.col("R"))
    )


def repaired_rows(batches: DataFrame, stream_rows: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """Every row that ``batches`` (see :func:`promised_batches`) promise, once; ``restored`` if it had not landed.

    Ranges are unfolded in blocks spread over the cluster. Landed rows outside the promised ranges are not returned.
    """
    text = microbatch_row_text(F.col("partition"), F.col("row"), F.col("range_lo"), F.col("range_hi"))
    promised = expand_numbered_rows(batches, F.col("P"), F.col("lo"), F.col("hi"), ["checkpoint", "batch_id"]).select(
        "checkpoint", "batch_id", "partition", "row", text.alias("string_value")
    )
    runs = sink_jobs.where(F.col("checkpoint").isNotNull()).select("job_id", "checkpoint").distinct()
    landed = (
        stream_rows.join(runs, "job_id")
        .select("checkpoint", F.col("epoch_id").alias("batch_id"), "string_value", F.lit(False).alias("restored"))
        .distinct()
    )
    return promised.join(landed, ["checkpoint", "batch_id", "string_value"], "left").select(
        "checkpoint", "batch_id", "partition", "row", "string_value", F.coalesce("restored", F.lit(True)).alias("restored")
    )


def exactly_once_audit(
    offset_lines: DataFrame, committed_batches: DataFrame, stream_rows: DataFrame, sink_jobs: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Per committed batch of a file-sink micro-batch query: missing, extra and repeated rows.

    ``offset_lines`` has (checkpoint, batch_id, offset_json); ``committed_batches``
    (checkpoint, batch_id); ``sizes`` (checkpoint, partitions, rows_per_partition).
    The expected rows are never generated: the count of expected pairs that
    landed is taken from the landed rows that fall inside the promised range,
    and the missing and extra counts follow from it.
    """
    scratch_root(stream_rows.sparkSession)  # checkpoint() needs the session's shared folder
    batches = promised_batches(offset_lines, committed_batches, sizes).checkpoint()  # one row per batch, read twice below
    ranges = batches.select("checkpoint", F.col("batch_id").alias("epoch_id"), "P", "lo", "hi")
    runs = sink_jobs.where(F.col("checkpoint").isNotNull()).select("job_id", "checkpoint")
    audited = stream_rows.join(runs, "job_id").join(ranges, ["checkpoint", "epoch_id"])
    j = (
        parse_rows(audited)
        .where(F.col("source").isin("microbatch", "continuous"))
        .groupBy("checkpoint", F.col("epoch_id").alias("batch_id"), "P", "lo", "hi", "partition", "row")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    inside = (F.col("partition") >= 1) & (F.col("partition") <= F.col("P")) & (F.col("row") > F.col("lo")) & (
        F.col("row") <= F.col("hi")
    )
    stats = j.groupBy("checkpoint", "batch_id").agg(
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.count(F.when(inside, 1)).alias("hits"),
        F.sum("copies").alias("landed_rows"),
    )
    out = batches.join(stats, ["checkpoint", "batch_id"], "left")
    hits = F.coalesce("hits", F.lit(0))
    distinct_pairs = F.coalesce("distinct_pairs", F.lit(0))
    return out.select(
        "checkpoint",
        "batch_id",
        (F.col("P") * F.col("R")).alias("expected_rows"),
        (F.col("P") * F.col("R") - hits).cast("bigint").alias("missing"),
        (distinct_pairs - hits).cast("bigint").alias("extra"),
        (F.coalesce("landed_rows", F.lit(0)) - distinct_pairs).cast("bigint").alias("repeated"),
    )
