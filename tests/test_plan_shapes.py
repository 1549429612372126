"""Plan checks: filters and column pruning reach the Parquet scans."""

from rowledger.plans import insights, trace_audits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_summary_prunes_and_pushes_down(spark, sf_small):
    plan = _plan(trace_audits.job_commit_summary(spark, sf_small))
    assert "PushedFilters: [IsNotNull(sink), EqualTo(sink,trace)]" in plan
    assert "ReadSchema: struct<job_id:string,kind:string,sink:string>" in plan


def test_committed_trace_pushes_marker_filter(spark, sf_small):
    plan = _plan(trace_audits.committed_trace(spark, sf_small))
    assert "Not(EqualTo(row_text,>>> ABORTED <<<))" in plan
    assert "ReadSchema: struct<job_id:string,epoch_id:bigint,status:string,task_token:string>" in plan


def test_heavy_hitters_first_pass_reads_only_text(spark, sf_small):
    plan = _plan(trace_audits.heavy_hitter_row_texts(spark, sf_small))
    assert "ReadSchema: struct<row_text:string>" in plan
    assert "CartesianProduct" not in plan


def test_aborted_attempts_find_markers_at_the_scan(spark, sf_small):
    plan = _plan(trace_audits.aborted_attempts(spark, sf_small))
    assert "EqualTo(row_text,>>> ABORTED <<<)" in plan
    assert "LeftSemi" in plan


def test_retry_statistics_never_multiply_the_lines(spark, sf_small):
    assert "Expand" not in _plan(trace_audits.retry_statistics(spark, sf_small))


def test_exported_jobs_are_gathered(spark, sf_small, tmp_path):
    trace_audits.trace_export_by_job(spark, sf_small, str(tmp_path / "export"))
    files = {folder: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "export").glob("job_id=*")}
    assert files and set(files.values()) == {1}


def test_duplicates_are_looked_for_by_hash_first(spark, sf_small):
    plan = _plan(trace_audits.duplicate_trace_lines(spark, sf_small))
    assert "HashAggregate(keys=[_hash" in plan and "LeftSemi" in plan


def test_committed_lines_are_dealt_out_once(spark, sf_small):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as with many receipts
    try:
        plan = _plan(insights.trace_row_field_parse(spark, sf_small))
    finally:
        spark.conf.set(key, before)
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "row_text" in line]
