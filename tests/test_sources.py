"""Numbered-row sources: counts, exact texts, partitioning, validation, streams."""

import tempfile

import pytest

from rowledger.sources.formats import register


@pytest.mark.parametrize("opts,expected", [({}, 25), ({"partitions": "1"}, 5), ({"partitions": "1", "rowsPerPartition": "1"}, 1)])
def test_batch_counts_by_name(spark, opts, expected):
    register(spark)
    reader = spark.read.format("sequence")
    for k, v in opts.items():
        reader = reader.option(k, v)
    assert reader.load().count() == expected


@pytest.mark.parametrize("bad", [{"partitions": "0"}, {"partitions": "-2"}, {"rowsPerPartition": "five"},
                                 {"partitions": "3.0"}, {"partitions": " 4"}, {"partitions": "9999999999"}])
def test_invalid_options_fail_at_load(spark, bad):
    register(spark)
    reader = spark.read.format("sequence")
    for k, v in bad.items():
        reader = reader.option(k, v)
    with pytest.raises(Exception, match="partitions|rowsPerPartition"):
        reader.load()


def _run_once(df, checkpoint, name):
    q = df.writeStream.format("memory").queryName(name).trigger(once=True).option("checkpointLocation", checkpoint).start()
    q.awaitTermination()


def test_microbatch_by_name_offsets_and_text(spark):
    register(spark)
    checkpoint = tempfile.mkdtemp()
    out = tempfile.mkdtemp() + "/out"
    df = spark.readStream.format("sequence").option("partitions", 2).option("rowsPerPartition", 3).load()
    for _ in range(2):
        q = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .trigger(once=True).start())
        q.awaitTermination()
    texts = sorted(r[0] for r in spark.read.parquet(out).collect())
    assert len(texts) == 12
    assert 'Partition: 1 || Row 4 in range of ({"rowNum":3} through {"rowNum":6}]' in texts
    assert 'Partition: 2 || Row 3 in range of ({"rowNum":0} through {"rowNum":3}]' in texts
    import json

    with open(f"{checkpoint}/offsets/1") as fh:
        assert json.loads(fh.read().strip().splitlines()[-1]) == {"rowNum": 6}


def test_microbatch_by_name_default_counts(spark):
    register(spark)
    for opts, expected in (({}, 25), ({"partitions": "1"}, 5)):
        reader = spark.readStream.format("sequence")
        for k, v in opts.items():
            reader = reader.option(k, v)
        name = f"named_{expected}"
        _run_once(reader.load(), tempfile.mkdtemp(), name)
        assert spark.table(name).count() == expected
