"""Committed rows are never lost, and streaming jobs read tables of any number of files."""

import os
import shutil

import pytest
from pyarrow import fs as pafs
from pyspark.sql import functions as F

from rowledger.functions.integers import strict_int
from rowledger.operators.row_fields import parse_fields
from rowledger.operators.sink import read_trace, write_trace
from rowledger.plans import trace_audits
from rowledger.session import fresh_folder
from rowledger.sources import formats
from rowledger.streaming import trace_streams
from rowledger.tables import read_table


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory):
    """The small tables, those that jobs stream stored as three files each."""
    folder = tmp_path_factory.mktemp("split")
    for name in os.listdir(f"{data_root}/sf0.001"):
        table = name.removesuffix(".parquet")
        if table in ("events", "trace_rows", "stream_rows"):
            read_table(spark, f"{data_root}/sf0.001", table).repartition(3).write.parquet(f"{folder}/{name}")
        else:
            shutil.copy(f"{data_root}/sf0.001/{name}", folder)
    return str(folder)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (trace_streams.progress_upsert, ["checkpoint", "partition", "last_row", "updated_at"]),
        (trace_streams.trace_throughput_per_minute, ["window_start", "rows", "jobs"]),
        (trace_streams.trace_write_sessions, ["job_id", "session_start", "session_end", "rows"]),
    ],
)
def test_several_files_give_the_same_result(spark, sf_small, split_dir, job, columns):
    one, several = (job(spark, folder).select(*columns).collect() for folder in (sf_small, split_dir))
    assert one and sorted(map(str, one)) == sorted(map(str, several))


def test_paths_of_common_stores():
    local = pafs.LocalFileSystem()
    for path in ("/a/b", "file:/a/b", "file:///a/b"):
        assert formats._filesystem(path) == (local, "/a/b")
    assert formats._filesystem("s3a://bucket/key?region=us-east-1")[1] == "bucket/key"
    with pytest.raises(ValueError):
        formats._filesystem("unknown://x/y")


def test_a_job_id_serves_one_batch_write(spark):
    path = fresh_folder(spark, "trace")
    write_trace(spark.range(10), path, "append", job_id="once")
    with pytest.raises(Exception, match="already written"):
        write_trace(spark.range(10), path, "append", job_id="once")
    assert read_trace(spark, path, committed_only=True).count() == 10


def test_writing_by_name_renders_like_the_library(spark):
    df = spark.sql(
        "select explode(array(1.0d, 0.1d, 1e7d, -2.5e-5d, 123456.789d, 0d, double('NaN'))) as d, float(0.1) as f, 1.50 as n, true as b, "
        "timestamp'2024-01-02 03:04:05.120' as t, timestamp'2024-01-02 00:00:00' as u, date'2024-01-02' as y, string(null) as s"
    )
    by_name, by_call = fresh_folder(spark, "trace"), fresh_folder(spark, "trace")
    formats.register(spark)
    df.write.format("trace").mode("append").option("path", by_name).save()
    write_trace(df, by_call, "append")
    lines = [sorted(r.row_text for r in read_trace(spark, p).select("row_text").collect()) for p in (by_name, by_call)]
    assert lines[0] == lines[1]
    named = fresh_folder(spark, "trace")
    spark.range(1).select(F.lit("x").alias("row_text")).write.format("trace").mode("append").option("path", named).save()
    assert read_trace(spark, named).first().row_text == "[x]"


def test_a_missing_sink_is_an_error(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_trace(spark, fresh_folder(spark, "nothing")).count()


def test_paced_source_never_bursts(monkeypatch):
    now = [100.0]
    monkeypatch.setattr("time.monotonic", lambda: now[0])
    reader = formats._PacedStreamReader(2, -10, -3, 2)
    seen = []
    for seconds in (0, 1, 1, 30, 1):  # the fourth request comes late
        now[0] += seconds
        seen.append(formats._by_partition(reader.latestOffset())[1])
    assert seen == [-8, -6, -4, -3, -3]
    restarted = formats._PacedStreamReader(2, -10, 100, 2)
    restarted.partitions(formats._paced_offsets({1: -10, 2: -10}), formats._paced_offsets({1: 5, 2: 4}))
    assert formats._by_partition(restarted.latestOffset()) == {1: 7, 2: 6}


def test_patterns_reject_a_final_line_break(spark):
    df = spark.createDataFrame([("5",), ("5\n",)], "v string")
    assert [r[0] for r in df.select(strict_int(F.col("v"))).collect()] == [5, None]


def test_field_parse_returns_every_line(spark):
    # Made-up lines: a line break inside a text, a value too few, no brackets, an unknown job.
    lines = [("a", "[1,x\ny]"), ("a", "[1]"), ("a", "plain"), ("b", "[1]")]
    trace = spark.createDataFrame([(j, 0, 0, "t", t) for j, t in lines], "job_id string, epoch_id long, partition_id int, task_token string, row_text string")
    jobs = spark.createDataFrame([("a", "struct<id:bigint,name:string>")], "job_id string, input_schema string")
    rows = parse_fields(trace, jobs).collect()
    assert {(r.job_id, r.row_text) for r in rows} == set(lines)
    assert [(r.field_name, r.value_text) for r in rows if r.parsed] == [("id", "1"), ("name", "x\ny")]


def test_receipts_table_can_be_updated_again(spark, sf_small):
    table = fresh_folder(spark, "receipts")
    first = sorted(map(str, trace_audits.receipts_upsert(spark, sf_small, table).collect()))
    assert first and first == sorted(map(str, trace_audits.receipts_upsert(spark, sf_small, table).collect()))
