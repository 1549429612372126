"""Streams that follow the ledger: any order of arrival gives the same table, and late lines are dropped where they should be."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from rowledger.streaming import committed_table, trace_streams
from rowledger.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows


def in_files(spark, df, folder, parts):
    """A stream of ``df`` in files that arrive one by one."""
    for part in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_table_does_not_depend_on_the_order_of_arrival(spark, odd_dir):
    names = ("trace_rows", "commit_receipts")
    runs = read_table(spark, odd_dir, "sink_jobs").where("checkpoint is not null").select("job_id", "checkpoint")
    folder = tempfile.mkdtemp() + "/table"
    streams = [in_files(spark, read_table(spark, odd_dir, name), f"{tempfile.mkdtemp()}/{name}", 3) for name in names]
    committed_table.follow_commits(*streams, runs, folder, once=True)  # stopped after its first files
    assert committed_table.read_committed(spark, folder).count() >= 0
    committed_table.follow_commits(*streams, runs, folder, availableNow=True)
    assert_same_rows(committed_table.read_committed(spark, folder), odd_dir, committed_table.COMMITTED_STREAM_TABLE_SQL)


def test_lines_behind_the_watermark_are_dropped(spark):
    """Made-up lines: an hour passes and one more line of the first minute arrives."""
    folder = tempfile.mkdtemp()
    start = dt.datetime(2024, 1, 1)
    for minutes in ([0, 0], [60], [61], [0, 61], [120], [121], [122]):
        rows = [("job", None, 0, 0, None, "[1]", start + dt.timedelta(minutes=m)) for m in minutes]
        spark.createDataFrame(rows, SCHEMAS["trace_rows"]).coalesce(1).write.mode("append").parquet(f"{folder}/trace_rows.parquet")
    found = {r.window_start: r.rows for r in trace_streams.watermarked_throughput(spark, folder).collect()}
    assert found[start] == 2
    assert found[start + dt.timedelta(minutes=60)] == 1


def test_a_trigger_counts_windows_in_few_tasks(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(trace_streams, "fresh_folder", lambda _, name: str(tmp_path / name))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        trace_streams.watermarked_throughput(spark, sf_small)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([part for part in (tmp_path / "checkpoint/state/0").iterdir() if part.name.isdigit()]) == 8


def test_arrivals_are_filed_without_holding_them(spark, sf_small, monkeypatch):
    def held(*_):
        raise AssertionError("a batch was kept in memory")

    for name in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(1)), name, held)
    assert_same_rows(committed_table.committed_stream_table(spark, sf_small), sf_small, committed_table.COMMITTED_STREAM_TABLE_SQL)


def test_sessions_are_merged_in_small_shares_of_the_input(spark, sf_small, monkeypatch):
    sessions, read = [], trace_streams.table_stream
    monkeypatch.setattr(trace_streams, "table_stream", lambda session, *rest: sessions.append(session) or read(session, *rest))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert trace_streams.trace_write_sessions(spark, sf_small).count() > 0
    assert sessions[0].conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
