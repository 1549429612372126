"""Resolving load requests by format name, on small made-up requests with odd values."""

from rowledger.operators.configs import quarantine, resolve_configs, volume_by_role
from rowledger.plans.generators import batch_rows, continuous_rows, microbatch_rows

FORMATS = [
    (1, "v2batchdatasource", "V2BatchDataSource", "batch_source", [("partitions", "5"), ("rowsperpartition", "5")]),
    (2, "v2microbatchdatasource", "V2MicroBatchDataSource", "microbatch_source", [("partitions", "5"), ("rowsperpartition", "5")]),
    (3, "v2continuousdatasource", "V2ContinuousDataSource", "continuous_source",
     [("partitions", "5"), ("start", "0"), ("end", "1000000")]),
    (4, "v2batchdatasink", "V2BatchDataSink", "batch_sink", []),
    (6, "sequence", "V2BatchDataSource", "batch_source", [("partitions", "5"), ("rowsperpartition", "5")]),
    (7, "sequence", "V2MicroBatchDataSource", "microbatch_source", [("partitions", "5"), ("rowsperpartition", "5")]),
]

CONFIGS = [
    (1, " v2batchdatasource ", [("Partitions", "2"), ("rowsPerPartition", "3")]),
    (2, "V2BatchDataSource", [("partitions", "3.0"), ("partitions", "4")]),  # last key wins
    (3, "V2BatchDataSource", [("partitions", "4"), ("partitions", "five")]),
    (4, "Sequence", None),  # null list: defaults, two roles
    (5, "nope", [("partitions", "1")]),
    (6, "V2ContinuousDataSource", [("start", "-2"), ("End", "1"), ("partitions", "1")]),
    (7, "V2ContinuousDataSource", [("start", "5"), ("end", "5")]),
    (8, "V2MicroBatchDataSource", [("partitions", "+3"), ("rowsperpartition", "2147483648")]),
    (9, "V2BatchDataSink", []),
    (10, "V2BatchDataSource", [("partitions", "0"), ("unknown", "x")]),
    (11, "V2BatchDataSource", [("partitions", " 4")]),
    (12, "V2BatchDataSource", [("partitions", "-0"), ("rowsperpartition", "")]),
]


def _frames(spark):
    fmt = spark.createDataFrame(
        [(i, s, c, r, [{"key": k, "value": v} for k, v in o]) for i, s, c, r, o in FORMATS],
        "format_id int, short_name string, class_name string, role string, options array<struct<key:string,value:string>>",
    )
    cfg = spark.createDataFrame(
        [(i, f, None if o is None else [{"key": k, "value": v} for k, v in o]) for i, f, o in CONFIGS],
        "config_id bigint, format string, options array<struct<key:string,value:string>>",
    )
    return cfg, fmt


def test_resolution(spark):
    cfg, fmt = _frames(spark)
    got = {(r.config_id, r.role): r for r in resolve_configs(cfg, fmt).collect()}
    assert got[(1, "batch_source")].partitions == 2 and got[(1, "batch_source")].rows_per_partition == 3
    assert got[(1, "batch_source")].valid
    assert got[(2, "batch_source")].partitions == 4 and got[(2, "batch_source")].valid
    assert not got[(3, "batch_source")].valid and got[(3, "batch_source")].reason == "bad_integer"
    assert got[(3, "batch_source")].partitions is None
    assert {k for k in got if k[0] == 4} == {(4, "batch_source"), (4, "microbatch_source")}
    assert got[(4, "microbatch_source")].partitions == 5 and got[(4, "microbatch_source")].valid
    assert got[(5, None)].reason == "unknown_format" and got[(5, None)].error is not None
    c6 = got[(6, "continuous_source")]
    assert (c6.start_at, c6.end_at, c6.valid, c6.rows_per_partition) == (-2, 1, True, None)
    assert got[(7, "continuous_source")].reason == "out_of_range"
    m8 = got[(8, "microbatch_source")]
    assert m8.partitions == 3 and m8.rows_per_partition is None and m8.reason == "bad_integer"
    assert got[(9, None)].reason == "unknown_format"
    assert got[(10, "batch_source")].reason == "out_of_range"
    assert got[(11, "batch_source")].reason == "bad_integer"
    assert got[(12, "batch_source")].reason == "bad_integer"
    assert all((r.error is None) == r.valid for r in got.values())


def test_quarantine_and_volume(spark):
    cfg, fmt = _frames(spark)
    resolved = resolve_configs(cfg, fmt)
    q = {r.config_id: r.reason for r in quarantine(resolved).collect()}
    assert q == {3: "bad_integer", 5: "unknown_format", 7: "out_of_range", 8: "bad_integer",
                 9: "unknown_format", 10: "out_of_range", 11: "bad_integer", 12: "bad_integer"}
    vol = {r.role: r for r in volume_by_role(resolved).collect()}
    assert vol["batch_source"].valid_configs == 3
    assert vol["batch_source"].rows_per_read == 6 + 4 * 5 + 25
    assert vol["continuous_source"].rows_per_read is None


def test_generated_rows(spark):
    cfg, fmt = _frames(spark)
    resolved = resolve_configs(cfg, fmt)
    b = batch_rows(resolved).where("config_id = 1").collect()
    assert sorted(r.string_value for r in b) == sorted(
        f"Partition: {p} || Row {r} of 3" for p in (1, 2) for r in (1, 2, 3)
    )
    m = microbatch_rows(resolved).where("config_id = 4").collect()
    assert len(m) == 3 * 25 and {r.batch_id for r in m} == {0, 1, 2}
    assert 'Partition: 5 || Row 15 in range of ({"rowNum":10} through {"rowNum":15}]' in {r.string_value for r in m}
    c = continuous_rows(resolved).where("config_id = 6").collect()
    assert sorted((r.partition, r.row) for r in c) == [(1, -1), (1, 0), (1, 1)]
