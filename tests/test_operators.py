"""Skew-safe operators against brute force on small made-up inputs with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from rowledger.operators import jobs as jb
from rowledger.operators import landed as ld
from rowledger.operators import trace_audits as ta
from rowledger.operators.row_fields import split_top_level


def _brute_gaps(values):
    out = []
    by_key = {}
    for k, v in values:
        by_key.setdefault(k, set()).add(v)
    for k, vs in by_key.items():
        s = sorted(vs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                out.append((k, a + 1, b - 1, b - a - 1))
    return sorted(out)


def test_gap_runs_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(ld, "GAP_BUCKET", 8)
    rng = random.Random(7)
    values = [("a", v) for v in rng.sample(range(-40, 200), 90)] + [("b", 5), ("b", 5), ("b", 30), ("c", 1)]
    df = spark.createDataFrame(values, "k string, row long")
    got = sorted(tuple(r) for r in ld.gap_runs(df, ["k"]).select("k", "gap_from", "gap_to", "missing").collect())
    assert got == _brute_gaps(values)


def _brute_lineage(jobs):
    parent = dict(jobs)
    out = {}
    for j in parent:
        seen, cur, depth = {j}, j, 0
        while True:
            p = parent.get(cur)
            if p is None or p not in parent:
                out[j] = (cur, depth)
                break
            if p in seen:
                out[j] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_run_lineage_chains_and_cycles(spark):
    jobs = [(f"j{i}", f"j{i - 1}" if i > 0 else None) for i in range(37)]
    jobs += [("x", "y"), ("y", "z"), ("z", "x"), ("w", "x"), ("u", "missing"), ("self", "self")]
    df = spark.createDataFrame(jobs, "job_id string, resumed_from string")
    got = {r.job_id: (r.root_job_id, r.depth) for r in jb.run_lineage(df).collect()}
    assert got == _brute_lineage(jobs)


def test_heavy_hitters_exact(spark):
    texts = ["hot"] * 30 + ["warm"] * 2 + [f"cold{i}" for i in range(968)]
    df = spark.createDataFrame([(t,) for t in texts], "row_text string")
    got = {r.row_text: r.approx_count for r in ta.heavy_hitter_row_texts(df, share=0.002).collect()}
    assert got == {"hot": 30, "warm": 2}


def test_replay_consistency(spark):
    rows = [("q1", 0, "r1", "a"), ("q1", 0, "r1", "b"), ("q1", 0, "r2", "a"), ("q1", 0, "r2", "b"), ("q1", 0, "r2", "b"),
            ("q1", 1, "r1", "a"), ("q1", 1, "r2", "c"), ("q1", 2, "r1", "a")]
    landed = spark.createDataFrame([(r, e, v) for _, e, r, v in rows], "job_id string, epoch_id long, string_value string")
    jobs = spark.createDataFrame([("r1", "q1"), ("r2", "q1")], "job_id string, checkpoint string")
    got = {(r.epoch_id, r.runs, r.identical) for r in ld.replay_consistency(landed, jobs).collect()}
    assert got == {(0, 2, True), (1, 2, False)}


@pytest.mark.parametrize(
    "text,parts",
    [
        ("1,a,b", ["1", "a", "b"]),
        ('7,{"page":"/p/1","sid":"x,y"},z', ["7", '{"page":"/p/1","sid":"x,y"}', "z"]),
        ("3,WrappedArray(1.0, -2.5),4", ["3", "WrappedArray(1.0, -2.5)", "4"]),
        ("", [""]),
    ],
)
def test_split_top_level(text, parts):
    assert split_top_level(text) == parts


def test_committed_trace_rules(spark):
    # Made-up trace and receipts covering repeats, markers, null tokens and null epochs.
    trace = spark.createDataFrame(
        [
            ("j", None, 0, 0, "t1", "[1]", None),
            ("j", None, 0, 0, "t1", "[1]", None),
            ("j", None, 0, 0, "t1", ">>> ABORTED <<<", None),
            ("j", None, 1, 0, None, "[2]", None),
            ("j", 3, 1, 0, "t2", "[3]", None),
            ("j", None, 2, 1, "t3", "[4]", None),
        ],
        "job_id string, epoch_id long, partition_id int, attempt_number int, task_token string, row_text string, "
        "written_at timestamp",
    )
    receipts = spark.createDataFrame(
        [("j", None, " Committed ", "t1"), ("j", None, "committed", "t2"), ("j", None, "aborted", "t3")],
        "job_id string, epoch_id long, status string, task_token string",
    )
    from rowledger.operators.trace import committed_trace

    assert [r.row_text for r in committed_trace(trace, receipts).collect()] == ["[1]"]
    assert committed_trace(trace, receipts, distinct=False).count() == 2


def test_classifier_beats_chance_on_held_out_jobs(spark, odd_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from rowledger.plans.insights import task_abort_classifier

    scored = task_abort_classifier(spark, odd_dir)
    test = scored.where("split = 'test'").select(
        F.col("aborted").cast("double").alias("label"), F.col("abort_probability").alias("rawPrediction")
    )
    assert BinaryClassificationEvaluator().evaluate(test) > 0.7
    assert scored.count() == scored.select("job_id", "task_token", "epoch_id", "partition_id").distinct().count()


def test_forecast_matches_brute_force(spark, sf_small):
    from rowledger.plans.insights import epoch_latency_forecast
    from rowledger.plans.trace_audits import epoch_latency

    lat = {}
    for r in epoch_latency(spark, sf_small).collect():
        lat.setdefault(r.job_id, []).append((r.epoch_id, r.latency_seconds))
    for r in epoch_latency_forecast(spark, sf_small).collect():
        series = [v for _, v in sorted(lat[r.job_id])]
        assert r.epochs == len(series)
        assert r.forecast_latency_seconds == pytest.approx(sum(series[-5:]) / len(series[-5:]))


def test_field_parse_round_trip(spark, sf_small):
    from rowledger.plans.insights import trace_row_field_parse

    fields = trace_row_field_parse(spark, sf_small)
    assert fields.where("not parsed").count() == 0
    rebuilt = (
        fields.groupBy("job_id", "task_token", "row_text", "epoch_id", "partition_id")
        .agg(F.sort_array(F.collect_list(F.struct("field_index", F.coalesce("value_text", F.lit("null")).alias("v")))).alias("f"))
        .select("row_text", F.concat(F.lit("["), F.concat_ws(",", F.col("f.v")), F.lit("]")).alias("again"))
    )
    assert rebuilt.where(F.col("row_text") != F.col("again")).count() == 0


def test_schema_fields_of():
    from rowledger.operators.row_fields import schema_fields_of

    assert schema_fields_of("struct<a:bigint,b:array<float>,c:decimal(10,2)>") == [
        {"name": "a", "type": "bigint"}, {"name": "b", "type": "array<float>"}, {"name": "c", "type": "decimal(10,2)"}]
    assert schema_fields_of("struct<m:map<string,int>,s:struct<x:int,y:string>>")[1]["type"] == "struct<x:int,y:string>"
    assert schema_fields_of("struct<>") == []
    assert schema_fields_of("not a schema") is None and schema_fields_of(None) is None
