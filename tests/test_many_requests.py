"""What the driver holds stays the same for many load requests and many cores."""

import threading
import time

from pyspark.sql.readwriter import DataFrameWriter

from rowledger.operators.sink import read_receipts, stream_trace, write_trace


def test_batch_writes_need_no_python_format(spark, tmp_path, monkeypatch):
    formats = []
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: formats.append(name))
    jobs = {write_trace(spark.range(0, 4, 1, 2), f"{tmp_path}/t"): [2, 2], write_trace(spark.range(1).where("false"), f"{tmp_path}/t"): [0]}
    receipts = read_receipts(spark, f"{tmp_path}/t").where("status = 'committed'").collect()
    assert not formats and {job: [r.row_count for r in receipts if r.job_id == job] for job in jobs} == jobs
