"""Approximate jobs checked against exact answers within their stated error bounds."""

import pytest

from rowledger.operators import row_sketches
from rowledger.plans import trace_audits
from tests.compare import duck

EXACT_DISTINCT = trace_audits.COMMITTED_TRACE_SQL.join(
    ["WITH ct AS (", ") SELECT job_id, count(DISTINCT row_text) AS n FROM ct GROUP BY job_id"]
)

EXACT_LENGTHS = trace_audits.COMMITTED_TRACE_SQL.join(
    ["WITH ct AS (", ") SELECT j.kind, length(ct.row_text) AS len FROM ct JOIN sink_jobs j USING (job_id)"]
)

EXACT_TEXT_COUNTS = "SELECT row_text, count(*) AS n, (SELECT count(*) FROM trace_rows) AS total FROM trace_rows GROUP BY row_text"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r.job_id: r.n for r in duck(data_dir, EXACT_DISTINCT).itertuples()}
    got = {r.job_id: r.approx_distinct for r in trace_audits.approx_distinct_rows_per_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for job, n in exact.items():
        assert got[job] >= 1 and abs(got[job] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_length_quantiles_within_rank_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lengths = duck(data_dir, EXACT_LENGTHS)
    for r in trace_audits.approx_row_length_quantiles(spark, data_dir).collect():
        values = sorted(lengths[lengths.kind == r.kind]["len"].tolist())
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            target = q * len(values)
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_heavy_hitters_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = duck(data_dir, EXACT_TEXT_COUNTS)
    total = int(exact["total"].iloc[0])
    counts = dict(zip(exact["row_text"], exact["n"]))
    got = {r.row_text: r.approx_count for r in trace_audits.heavy_hitter_row_texts(spark, data_dir).collect()}
    for text, n in counts.items():
        if n >= 0.001 * total:
            assert text in got
        if n < 0.0005 * total:
            assert text not in got
    for text, c in got.items():
        assert abs(c - counts[text]) <= 0.0001 * total


def test_replay_differences_of_large_epochs(spark):
    # Made up: the restarted run wrote half of epoch 1 again, all of epoch 2, and epoch 3 for the first time.
    rows = "select {0} as job_id, {1}L as epoch_id, 0 as partition_id, {0} as task_token, concat('row ', id) as row_text from range({2}, {3})"
    parts = [("'old'", 1, 0, 20000), ("'new'", 1, 10000, 30000), ("'old'", 2, 0, 500), ("'new'", 2, 0, 500), ("'new'", 3, 0, 900)]
    trace = spark.sql(" union all ".join(rows.format(*p) for p in parts))
    receipts = trace.select("job_id", "epoch_id", "task_token").distinct().selectExpr("*", "'committed' as status")
    jobs = spark.createDataFrame([("old", None), ("new", "old"), ("new", "old"), ("late", "gone")], "job_id string, resumed_from string")
    sketches = row_sketches.epoch_sketches(trace, receipts)
    [found] = row_sketches.replay_differences(sketches, jobs).collect()
    assert (found.job_id, found.previous_job_id, found.epochs) == ("new", "old", 2)
    for got, exact in ((found.both, 10500), (found.only_previous, 10000), (found.only_this, 10000)):
        assert abs(got - exact) <= 0.1 * exact
    [second] = row_sketches.replay_differences(sketches, jobs, first_epoch=2).collect()
    assert (second.epochs, second.both, second.only_previous, second.only_this) == (1, 500, 0, 0)
    assert row_sketches.replay_differences(sketches, jobs, last_epoch=0).isEmpty()
