"""Recovery behaviour: per-partition offsets, block expansion, receipts replacement."""

import json
import os
import tempfile
import time

from rowledger.operators.sink import read_receipts
from rowledger.sources import formats


def _offset_files(checkpoint):
    folder = os.path.join(checkpoint, "offsets")
    if not os.path.isdir(folder):
        return []
    return sorted((int(n) for n in os.listdir(folder) if n.isdigit()))


def _offsets(checkpoint, batch):
    with open(os.path.join(checkpoint, "offsets", str(batch))) as fh:
        return json.loads(fh.read().strip().splitlines()[-1])


def test_repeated_epoch_commit_replaces_receipts(spark):
    path = tempfile.mkdtemp() + "/sink"
    opts = {"path": path, "job_id": "q-1"}

    def msg(pid, token, rows):
        return formats.TraceReceipt("q-1", 4, pid, 0, token, rows)

    formats._finish(opts, "Append", 4, [msg(0, "a", 2), msg(1, "b", 2)], "committed")
    formats._finish(opts, "Append", 4, [None], "aborted")
    formats._finish(opts, "Append", 4, [msg(0, "c", 2), msg(1, "d", 3)], "committed")
    rows = read_receipts(spark, path).collect()
    committed = sorted((r.partition_id, r.task_token, r.row_count) for r in rows if r.status == "committed")
    assert committed == [(0, "c", 2), (1, "d", 3)]
    aborted = [r for r in rows if r.status == "aborted"]
    assert len(aborted) == 1 and aborted[0].partition_id is None and aborted[0].epoch_id == 4


def test_paced_reader_offsets_by_partition():
    reader = formats._PacedStreamReader(3, -2, 4, 2)
    assert formats._by_partition(reader.initialOffset()) == {1: -2, 2: -2, 3: -2}
    # Offsets arrive in any list order; each partition resumes from its own row.
    start = {"partitionOffsets": [{"partition": 3, "offset": 1}, {"partition": 1, "offset": -1},
                                  {"partition": 2, "offset": 0}]}
    end = {"partitionOffsets": [{"partition": 2, "offset": 4}, {"partition": 3, "offset": 9},
                                {"partition": 1, "offset": 2}]}
    slices = {s.partition: (s.lo, s.hi) for s in reader.partitions(start, end)}
    assert slices == {1: (-1, 2), 2: (0, 4), 3: (1, 4)}
    rows = [t for s in reader.partitions(start, end) for b in reader.read(s) for t in b.column(0).to_pylist()]
    assert "Partition: 1 || Row 0 in range of -2 and 4" in rows
    assert "Partition: 3 || Row 4 in range of -2 and 4" in rows and len(rows) == 3 + 4 + 3
    # The paced position never falls behind a planned one and never passes the end.
    latest = formats._by_partition(reader.latestOffset())
    assert all(latest[p] >= slices[p][1] for p in latest) and max(latest.values()) <= 4


def test_paced_options_validated():
    import pytest

    with pytest.raises(ValueError):
        formats.paced_options({"start": "5", "end": "5"})
    with pytest.raises(ValueError):
        formats.paced_options({"partitions": "0"})
    assert formats.paced_options({}) == (5, 0, 1000000, 2)
