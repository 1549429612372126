"""The trace sink: lines, receipts, aborts, modes and streams."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowledger.operators.reports import job_abort_report
from rowledger.operators.sink import read_receipts, read_trace, stream_job_id, stream_trace, write_trace


def _path():
    return tempfile.mkdtemp() + "/sink"


def test_row_rendering_with_nulls(spark):
    path = _path()
    df = spark.createDataFrame([(1, None, "x"), (2, 3, "a,b")], "a int, b int, c string")
    write_trace(df, path, mode="Append")
    assert sorted(r.row_text for r in read_trace(spark, path, True).collect()) == ["[1,null,x]", "[2,3,a,b]"]


def test_receipt_for_empty_partitions(spark):
    path = _path()
    df = spark.createDataFrame([(1,), (2,)], "v int").repartition(4)
    write_trace(df, path, mode="Append")
    counts = sorted(r.row_count for r in read_receipts(spark, path).collect())
    assert counts == [0, 0, 1, 1]


def test_repeated_rows_are_kept(spark):
    path = _path()
    df = spark.createDataFrame([(1,), (1,), (1,)], "v int").coalesce(1)
    write_trace(df, path, mode="Append")
    assert read_trace(spark, path, True).count() == 3


def test_failed_job_aborts(spark):
    path = _path()
    df = spark.createDataFrame([(i,) for i in range(40)], "v int").repartition(4)
    boom = df.withColumn("v", F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="boom"):
        write_trace(boom, path, mode="Append", job_id="job-a")
    report = job_abort_report(read_trace(spark, path), read_receipts(spark, path), "job-a", 3).collect()[0]
    assert report.job_status == "aborted"
    assert report.committed_rows == 0
    assert report.aborted_receipts >= 1
    assert report.failed_attempts == 1
    assert read_trace(spark, path).where(F.col("row_text") == ">>> ABORTED <<<").count() == 1


def test_stream_append_and_update(spark):
    src = tempfile.mkdtemp() + "/in"
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (3, "a")], "id long, kind string").write.parquet(src)
    path = _path()
    stream = spark.readStream.schema("id long, kind string").parquet(src)
    cp = tempfile.mkdtemp()
    stream_trace(stream, path, cp, "append", availableNow=True).awaitTermination()
    lines = read_trace(spark, path, True).where(F.col("job_id") == stream_job_id(cp)).collect()
    assert sorted(r.row_text for r in lines) == ["[1,a]", "[2,b]", "[3,a]", "[3,a]"]
    assert {r.epoch_id for r in lines} == {0}
    cp2 = tempfile.mkdtemp()
    counts = stream.groupBy("kind").count()
    stream_trace(counts, path, cp2, "update", availableNow=True).awaitTermination()
    job2 = stream_job_id(cp2)
    assert sorted(r.row_text for r in read_trace(spark, path, True).where(F.col("job_id") == job2).collect()) == [
        "[a,3]", "[b,1]"]
    assert {r.mode for r in read_receipts(spark, path).where(F.col("job_id") == job2).collect()} == {"Update"}


def test_integer_rows(spark):
    path = _path()
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "value int not null")
    write_trace(df, path, mode="Append")
    assert sorted(r.row_text for r in read_trace(spark, path, True).collect()) == sorted(f"[{i}]" for i in range(1, 11))


def test_source_schema(spark):
    from rowledger.sources.formats import register

    register(spark)
    df = spark.read.format("sequence").load()
    assert df.schema.simpleString() == "struct<string_value:string>"


def test_export_twice_replaces_job_folders(spark, sf_small):
    from rowledger.plans.trace_audits import committed_trace, export_committed_trace

    out = tempfile.mkdtemp() + "/export"
    rows = committed_trace(spark, sf_small)
    export_committed_trace(rows, out)
    first = sorted(tuple(r) for r in spark.read.parquet(out).groupBy("job_id").count().collect())
    export_committed_trace(rows, out)
    second = sorted(tuple(r) for r in spark.read.parquet(out).groupBy("job_id").count().collect())
    assert first == second and sum(c for _, c in first) == rows.count()


def test_ingest_tables(spark, sf_small):
    from rowledger.plans.trace_audits import trace_ingest_validation

    out = tempfile.mkdtemp() + "/ingest"
    counts = {r.reason: r.rows for r in trace_ingest_validation(spark, sf_small, out).collect()}
    clean = spark.read.parquet(out + "/table=clean")
    quarantine = spark.read.parquet(out + "/table=quarantine")
    assert clean.count() == counts["valid"]
    assert quarantine.count() == sum(v for k, v in counts.items() if k != "valid")
    assert quarantine.where("reason is null").count() == 0


def test_nested_values_read_the_same_by_name_and_by_call(spark):
    """Made-up rows with nulls at every level, in several partitions."""
    from rowledger.sources.formats import register

    kinds = (
        "id int, tags array<string>, options array<struct<key: string, value: double>>, counts map<string, array<int>>, "
        "at struct<seen: timestamp, inner: struct<a: date, b: decimal(9,2)>>, matrix array<array<int>>"
    )
    time, day = dt.datetime(2024, 5, 6, 7, 8, 9), dt.date(2024, 1, 2)
    rows = [
        (1, ["x", None, "null", "a, b"], [("k", 1e7), None, (None, None)], {"a": [1, None], "b": None}, (time, (day, Decimal("1.50"))), [[1, 2], None, []]),
        (2, [], [], {}, (None, None), []),
        (3, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, kinds).repartition(2)
    called, named = _path(), _path()
    write_trace(df, called, mode="Append")
    register(spark)
    df.write.format("trace").mode("append").option("path", named).save()
    expected = [
        "[1,WrappedArray(x, null, null, a, b),WrappedArray([k,1.0E7], null, [null,null]),Map(a -> WrappedArray(1, null), b -> null),"
        "[2024-05-06 07:08:09.0,[2024-01-02,1.50]],WrappedArray(WrappedArray(1, 2), null, WrappedArray())]",
        "[2,WrappedArray(),WrappedArray(),Map(),[null,null],WrappedArray()]",
        "[3,null,null,null,null,null]",
    ]
    for path in (called, named):
        assert sorted(r.row_text for r in read_trace(spark, path, True).collect()) == expected
