"""Writing by format name, splitting an event stream into two jobs, and rebuilding landed batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowledger.operators.sink import read_trace, write_trace
from rowledger.plans import stream_audits
from rowledger.session import fresh_folder


def test_both_ways_of_writing_give_the_same_text(spark):
    times = [dt.datetime(2024, 1, 2, 3, 4, 10), dt.datetime(2024, 1, 2, 3, 4, 5, 120000), None]
    rows = spark.createDataFrame(list(zip(times, [44.0, 1e7, 1e-4], ["a", None, ""])), "t timestamp_ntz, d double, s string")
    by_call, by_name = fresh_folder(spark, "call"), fresh_folder(spark, "name")
    write_trace(rows, by_call)
    rows.write.format("trace").mode("append").option("path", by_name).save()
    found = [sorted(r.row_text for r in read_trace(spark, path, True).collect()) for path in (by_call, by_name)]
    assert found[0] == found[1] == sorted(["[2024-01-02 03:04:10.0,44.0,a]", "[2024-01-02 03:04:05.12,1.0E7,null]", "[null,1.0E-4,]"])


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_repair_agrees_with_the_audit(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = stream_audits.landed_rows_repair(spark, data_dir)
    assert rows.count() == rows.select("checkpoint", "batch_id", "partition", "row").distinct().count()
    counts = rows.groupBy("checkpoint", "batch_id").agg(F.count("*").alias("n"), F.sum(F.col("restored").cast("int")).alias("lost"))
    audit = stream_audits.exactly_once_audit(spark, data_dir).where("expected_rows > 0")
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in audit.select("checkpoint", "batch_id", "expected_rows", "missing").collect()}
