"""Task retries through the sink, in a separate Spark application that allows them."""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import json, sys, tempfile
    sys.path.insert(0, sys.argv[1])
    import pandas as pd
    from pyspark import TaskContext
    from rowledger.session import build_session
    from rowledger.operators.sink import read_receipts, read_trace, write_trace

    spark = build_session(master="local[2,3]")

    def fail_first_attempt(batches):
        # A made-up failure: partition 1 fails on its first attempt only.
        ctx = TaskContext.get()
        for pdf in batches:
            yield pdf
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("first attempt fails")

    df = spark.createDataFrame(pd.DataFrame({"v": range(20)})).repartition(2)
    path = tempfile.mkdtemp() + "/sink"
    write_trace(df.mapInPandas(fail_first_attempt, "v long"), path, mode="Append")
    receipts = [r.asDict() for r in read_receipts(spark, path).collect()]
    lines = [r.asDict() for r in read_trace(spark, path).collect()]
    committed = [r.row_text for r in read_trace(spark, path, committed_only=True).collect()]
    print(json.dumps({
        "receipts": [[r["partition_id"], r["attempt_number"], r["status"]] for r in receipts],
        "markers": [[r["partition_id"], r["attempt_number"]] for r in lines if r["row_text"] == ">>> ABORTED <<<"],
        "committed": sorted(committed),
    }))
    spark.stop()
    """
)


def test_retried_task_counts_once():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, root], capture_output=True, text=True, timeout=600, check=True
    ).stdout
    result = json.loads(out.strip().splitlines()[-1])
    assert sorted(result["receipts"]) == [[0, 0, "committed"], [1, 1, "committed"]]
    assert result["markers"] == [[1, 0]]
    assert result["committed"] == sorted(f"[{i}]" for i in range(20))


def test_each_aborted_write_runs_again(spark, data_root):
    from rowledger.plans import recovery_jobs
    from tests.compare import assert_same_rows

    data_dir = f"{data_root}/sf0.1"  # the smaller tables hold no aborted write of a valid request
    again = recovery_jobs.aborted_batch_rerun(spark, data_dir)
    assert again.select("job_id").distinct().count() == again.select("failed_job_id").distinct().count() > 1
    assert_same_rows(again, data_dir, recovery_jobs.ABORTED_BATCH_RERUN_SQL)
