"""Connector formats loadable by name: ``sequence`` and ``paced`` (sources), ``trace`` (sink).

``spark.read.format("sequence")`` and ``spark.readStream.format("sequence")``
load the numbered-row source with the options ``partitions`` and
``rowsPerPartition`` (keys in any case, defaults 5 and 5). Options are
validated when the DataFrame is defined, before any row is read; an invalid
value raises a clear error instead of producing placeholder rows.

``spark.readStream.format("paced")`` loads the paced source (options
``partitions``, ``start``, ``end``, ``rowsPerSecond``) with one
checkpointed offset per partition, ``{"partitionOffsets":[{"partition":p,
"offset":n},...]}``, so a restart resumes every partition from its own row.

``df.write.format("trace")`` and ``df.writeStream.format("trace")`` send every
row through the diagnostic sink. Options:

* ``path``: folder of the trace and receipts tables (layout below). Without
  a path the sink prints its
  lines, one per row, to the executors' standard output.
* ``job_id``: the id recorded with every line; a fresh id per batch write by
  default, the streaming query id for streams (pass a stable id instead, so an
  epoch whose tasks all failed is still recorded under the query's id).
* ``mode``: the save or output mode to record (Spark's Python writers only
  distinguish append and overwrite, so the mode is passed as a label).
* ``epoch_id``: records a batch write as one epoch of a stream (used when a
  stream is written batch by batch).

The input is expected to be a single ``row_text`` column rendered by
:func:`rowledger.operators.sink.write_trace`; other inputs are rendered here
column by column with Arrow's text casts.

Read back with :func:`rowledger.operators.sink.read_trace` and
:func:`rowledger.operators.sink.read_receipts`.
"""

from __future__ import annotations

import datetime as _dt
import re
import threading
import uuid
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

ABORT_MARKER = ">>> ABORTED <<<"
SEQUENCE_BATCH_ROWS = 65536


# ---------------------------------------------------------------- sink file layout
#
# Under the sink's ``path``:
#
#     trace/job_id=<job>/part-<epoch>-<partition>-<attempt>-<token>.parquet
#     receipts/job_id=<job>/<batch|epoch-N>-<committed|aborted>-<time>-<uuid>.parquet
#
# Every task attempt writes its own trace file, named by a fresh task token, so
# a retried or replayed task never overwrites another attempt's lines. A
# failing attempt ends its file with the abort marker. Every commit or abort
# adds one receipts file; a repeated commit of an epoch adds a newer set, and
# readers keep the latest committed set per (job, epoch), so a commit applied
# twice counts once. Files are written under hidden in-progress names and moved
# into place when complete. Everything goes through Arrow's filesystem layer,
# which reaches local disks, HDFS and object stores alike; on a cluster
# ``path`` must be shared storage.

TRACE_ARROW = pa.schema(
    [
        ("epoch_id", pa.int64()),
        ("partition_id", pa.int32()),
        ("attempt_number", pa.int32()),
        ("task_token", pa.string()),
        ("row_text", pa.string()),
        ("written_at", pa.timestamp("us", tz="UTC")),
    ]
)

RECEIPT_ARROW = pa.schema(
    [
        ("epoch_id", pa.int64()),
        ("mode", pa.string()),
        ("status", pa.string()),
        ("partition_id", pa.int32()),
        ("attempt_number", pa.int32()),
        ("task_token", pa.string()),
        ("row_count", pa.int64()),
        ("reported_at", pa.timestamp("us", tz="UTC")),
    ]
)

_SAFE_ID = re.compile(r"^[A-Za-z0-9_.\-]+$")


def check_job_id(job_id: str) -> str:
    if not job_id or not _SAFE_ID.match(job_id):
        raise ValueError(f"job_id must be letters, digits, '.', '_' or '-', got {job_id!r}")
    return job_id


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a Spark path, which may say ``s3a://`` or ``file:/`` with one slash."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), path
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    try:
        return pafs.FileSystem.from_uri(f"{scheme}:{rest}")
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as exc:
        raise ValueError(f"the trace sink cannot write to {path!r}: {exc}") from exc


def _epoch_tag(epoch_id: int | None) -> str:
    return "batch" if epoch_id is None else f"epoch-{epoch_id:020d}"


#: Lines are held until they fill a Parquet row group of about this size.
ROW_GROUP_BYTES = 64 << 20


class TraceFile:
    """The trace lines of one task attempt, streamed to one Parquet file.

    The file is written under a hidden in-progress name and moved to its final
    name when closed, so an attempt whose executor dies mid-write leaves no
    half-written file where readers look.
    """

    def __init__(self, root: str, job_id: str, epoch_id, partition_id: int, attempt: int, token: str):
        self.fs, base = _filesystem(root)
        folder = f"{base}/trace/job_id={job_id}"
        self.final = f"{folder}/part-{_epoch_tag(epoch_id)}-{partition_id:05d}-{attempt}-{token}.parquet"
        self.pending = f"{folder}/_inprogress-{token}.parquet"
        self.folder = folder
        self.meta = (epoch_id, partition_id, attempt, token)
        self.writer = None
        self.rows = 0
        self.held, self.held_bytes = [], 0

    def _open(self):
        if self.writer is None:
            self.fs.create_dir(self.folder, recursive=True)
            self.writer = pq.ParquetWriter(self.fs.open_output_stream(self.pending), TRACE_ARROW)

    def write(self, texts: pa.Array) -> None:
        n = len(texts)
        if n == 0:
            return
        self._open()
        epoch_id, partition_id, attempt, token = self.meta
        stamp = now_utc()
        table = pa.table(
            [
                pa.repeat(pa.scalar(epoch_id, pa.int64()), n),
                pa.repeat(pa.scalar(partition_id, pa.int32()), n),
                pa.repeat(pa.scalar(attempt, pa.int32()), n),
                pa.repeat(pa.scalar(token, pa.string()), n),
                texts.cast(pa.string()),
                pa.repeat(pa.scalar(stamp, pa.timestamp("us", tz="UTC")), n),
            ],
            schema=TRACE_ARROW,
        )
        self.held.append(table)
        self.held_bytes += table.nbytes
        self.rows += n
        if self.held_bytes >= ROW_GROUP_BYTES:
            self._flush()

    def _flush(self) -> None:
        if self.held:
            table = pa.concat_tables(self.held)
            self.writer.write_table(table, row_group_size=max(1, table.num_rows))
            self.held, self.held_bytes = [], 0

    def close(self) -> None:
        if self.writer is not None:
            self._flush()
            self.writer.close()
            self.writer = None
            self.fs.move(self.pending, self.final)


def write_receipts(root: str, job_id: str, epoch_id, status: str, receipts: list[dict]) -> None:
    """Write one commit's or abort's receipts as a new file (never replacing one).

    All receipts of one call share one ``reported_at``; a repeated commit of an
    epoch adds a newer set, and readers keep the latest committed set per
    (job, epoch). Append-only files behave the same on local disks, HDFS and
    object stores.
    """
    fs, base = _filesystem(root)
    folder = f"{base}/receipts/job_id={job_id}"
    fs.create_dir(folder, recursive=True)
    stamp = now_utc()
    cols = {name: [] for name in RECEIPT_ARROW.names}
    for r in receipts:
        cols["epoch_id"].append(epoch_id)
        cols["mode"].append(r.get("mode"))
        cols["status"].append(status)
        cols["partition_id"].append(r.get("partition_id"))
        cols["attempt_number"].append(r.get("attempt_number"))
        cols["task_token"].append(r.get("task_token"))
        cols["row_count"].append(r.get("row_count"))
        cols["reported_at"].append(stamp)
    table = pa.table(cols, schema=RECEIPT_ARROW)
    final = f"{folder}/{_epoch_tag(epoch_id)}-{status}-{stamp.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex}.parquet"
    # Written under a hidden name first so readers never see a partial file.
    pending = f"{folder}/_inprogress-{uuid.uuid4().hex}.parquet"
    with fs.open_output_stream(pending) as out:
        pq.write_table(table, out)
    fs.move(pending, final)


# ---------------------------------------------------------------- options


def _strict_int(name: str, raw) -> int:
    text = str(raw)
    body = text[1:] if text[:1] in "+-" else text
    if not body.isdigit() or not body.isascii():
        raise ValueError(f"option {name} must be an integer, got {raw!r}")
    value = int(text)
    if not -(2**31) <= value < 2**31:
        raise ValueError(f"option {name} is outside the 32-bit range: {raw!r}")
    return value


def sequence_options(options) -> tuple[int, int]:
    partitions = _strict_int("partitions", options.get("partitions", "5"))
    rows = _strict_int("rowsPerPartition", options.get("rowsperpartition", "5"))
    if partitions <= 0:
        raise ValueError(f"option partitions must be greater than 0, got {partitions}")
    if rows <= 0:
        raise ValueError(f"option rowsPerPartition must be greater than 0, got {rows}")
    return partitions, rows


# ---------------------------------------------------------------- sequence source


@dataclass
class _Slice(InputPartition):
    partition: int  # 1-based label
    lo: int  # rows lo+1 .. hi
    hi: int
    range_lo: int | None = None  # micro-batch range shown in the text
    range_hi: int | None = None
    total: int = 0


def _sequence_batches(part: _Slice):
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    for first in range(part.lo, part.hi, SEQUENCE_BATCH_ROWS):
        last = min(first + SEQUENCE_BATCH_ROWS, part.hi)
        rows = pa.array(np.arange(first + 1, last + 1, dtype=np.int64)).cast(pa.string())
        head = f"Partition: {part.partition} || Row "
        if part.range_lo is None:
            tail = f" of {part.total}"
        else:
            tail = f' in range of ({{"rowNum":{part.range_lo}}} through {{"rowNum":{part.range_hi}}}]'
        text = pc.binary_join_element_wise(head, rows, tail, "")
        yield pa.RecordBatch.from_arrays([text], names=["string_value"])


class _SequenceReader(DataSourceReader):
    def __init__(self, partitions: int, rows: int):
        self.p, self.r = partitions, rows

    def partitions(self):
        return [_Slice(i + 1, 0, self.r, total=self.r) for i in range(self.p)]

    def read(self, partition):
        yield from _sequence_batches(partition)


class _SequenceStreamReader(DataSourceStreamReader):
    """Every trigger reads the next ``R`` rows of every partition.

    The offset is ``{"rowNum": n}``, shared by all partitions. Spark plans a
    restarted query from its logged offsets first (``partitions(start, end)``),
    so the counter is raised to the last logged end there and never moves
    backwards.
    """

    def __init__(self, partitions: int, rows: int):
        self.p, self.r = partitions, rows
        self.current = 0

    def initialOffset(self):
        return {"rowNum": 0}

    def latestOffset(self):
        self.current += self.r
        return {"rowNum": self.current}

    def partitions(self, start, end):
        lo, hi = int(start["rowNum"]), int(end["rowNum"])
        self.current = max(self.current, hi)
        return [
            _Slice(i + 1, lo, hi, range_lo=lo, range_hi=hi) for i in range(self.p)
        ]

    def read(self, partition):
        yield from _sequence_batches(partition)

    def commit(self, end):
        return None


class SequenceSource(DataSource):
    """Numbered rows by name: ``format("sequence")`` for batch and micro-batch reads."""

    @classmethod
    def name(cls):
        return "sequence"

    def _parsed(self) -> tuple[int, int]:
        return sequence_options({k.lower(): v for k, v in dict(self.options).items()})

    def schema(self):
        self._parsed()
        return "string_value string not null"

    def reader(self, schema: StructType):
        return _SequenceReader(*self._parsed())

    def streamReader(self, schema: StructType):
        return _SequenceStreamReader(*self._parsed())


# ---------------------------------------------------------------- paced source


def paced_options(options) -> tuple[int, int, int, int]:
    partitions = _strict_int("partitions", options.get("partitions", "5"))
    start = _strict_int("start", options.get("start", "0"))
    end = _strict_int("end", options.get("end", "1000000"))
    rate = _strict_int("rowsPerSecond", options.get("rowspersecond", "2"))
    if partitions <= 0:
        raise ValueError(f"option partitions must be greater than 0, got {partitions}")
    if end <= start:
        raise ValueError(f"option end must be greater than start, got start={start}, end={end}")
    if rate <= 0:
        raise ValueError(f"option rowsPerSecond must be greater than 0, got {rate}")
    return partitions, start, end, rate


@dataclass
class _PacedSlice(InputPartition):
    partition: int  # 1-based label
    lo: int  # rows lo+1 .. hi
    hi: int
    start: int
    end: int


def _paced_offsets(values: dict) -> dict:
    return {"partitionOffsets": [{"partition": p, "offset": values[p]} for p in sorted(values)]}


def _by_partition(offset: dict) -> dict:
    # Matched by the partition field, whatever the list order.
    return {int(e["partition"]): int(e["offset"]) for e in offset["partitionOffsets"]}


class _PacedStreamReader(DataSourceStreamReader):
    """Each partition counts up from ``start + 1`` at ``rowsPerSecond`` and stops at ``end``.

    The offset keeps one position per partition, the last row it reached. The
    clock starts when offsets are first asked for. Each request grants the rows
    of the time since the last one, at most those of one second, so a slow or
    stopped query does not catch up in a burst. A restarted query goes on from
    its checkpointed offsets, which Spark plans first.
    """

    def __init__(self, partitions: int, start: int, end: int, rate: int):
        self.p, self.start, self.end, self.rate = partitions, start, end, rate
        self.reached = dict.fromkeys(range(1, partitions + 1), start)
        self.asked = None

    def initialOffset(self):
        return _paced_offsets({p: self.start for p in range(1, self.p + 1)})

    def latestOffset(self):
        import time

        now = time.monotonic()
        if self.asked is None:
            self.asked = now - 1  # the first request grants the rows of one second
        granted = min(self.rate, int((now - self.asked) * self.rate + 0.1))
        if granted:
            self.asked = now
        self.reached = {p: max(n, min(self.end, n + granted)) for p, n in self.reached.items()}
        return _paced_offsets(self.reached)

    def partitions(self, start, end):
        lo, hi = _by_partition(start), _by_partition(end)
        slices = []
        for p in range(1, self.p + 1):
            first = lo.get(p, self.start)
            last = max(first, min(hi.get(p, first), self.end))
            self.reached[p] = max(self.reached[p], last)
            slices.append(_PacedSlice(p, first, last, self.start, self.end))
        return slices

    def read(self, partition):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for first in range(partition.lo, partition.hi, SEQUENCE_BATCH_ROWS):
            last = min(first + SEQUENCE_BATCH_ROWS, partition.hi)
            rows = pa.array(np.arange(first + 1, last + 1, dtype=np.int64)).cast(pa.string())
            head = f"Partition: {partition.partition} || Row "
            tail = f" in range of {partition.start} and {partition.end}"
            text = pc.binary_join_element_wise(head, rows, tail, "")
            yield pa.RecordBatch.from_arrays([text], names=["string_value"])

    def commit(self, end):
        return None


class PacedSource(DataSource):
    """The paced source by name: ``readStream.format("paced")`` with per-partition offsets.

    Options ``partitions`` (5), ``start`` (0), ``end`` (1000000)
    and ``rowsPerSecond`` (2); validated when the DataFrame is
    defined. Runs under micro-batch triggers (a processing-time trigger of one
    second gives one epoch per second).
    """

    @classmethod
    def name(cls):
        return "paced"

    def _parsed(self):
        return paced_options({k.lower(): v for k, v in dict(self.options).items()})

    def schema(self):
        self._parsed()
        return "string_value string not null"

    def streamReader(self, schema: StructType):
        return _PacedStreamReader(*self._parsed())


# ---------------------------------------------------------------- trace sink


@dataclass
class TraceReceipt(WriterCommitMessage):
    job_id: str
    epoch_id: int | None
    partition_id: int
    attempt_number: int
    task_token: str
    row_count: int


def _decimal_text(value: float | None, single: bool) -> str | None:
    """A floating-point value as Spark casts it to text: plain from 0.001 to 10 million, else with an exponent."""
    import numpy as np

    if value is None:
        return None
    if not np.isfinite(value):
        return "NaN" if value != value else "Infinity" if value > 0 else "-Infinity"
    exact = Decimal(str(np.float32(value)) if single else repr(value))
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        text = format(exact, "f")
        return text if "." in text else f"{text}.0"
    sign, digits, power = exact.normalize().as_tuple()
    rest = "".join(map(str, digits[1:])) or "0"
    return f"{'-' * sign}{digits[0]}.{rest}E{power + len(digits) - 1}"


def _joined_lists(column, starts, texts, opening: str):
    """The texts of each list between brackets, null where the list is null."""
    import pyarrow as pa
    import pyarrow.compute as pc

    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pc.fill_null(texts, "null")), ", ")
    whole = pc.binary_join_element_wise(opening, whole, ")", "")
    return pc.if_else(column.is_valid(), whole, pa.scalar(None, pa.string()))


def _value_texts(column):
    """Each value of an Arrow column as the library writes it; nulls stay null."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    kind = column.type
    if pa.types.is_list(kind) or pa.types.is_large_list(kind) or pa.types.is_map(kind):
        offsets = column.offsets.to_numpy()
        # Null lists may cover values of their own; these are skipped.
        sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
        starts = np.append(0, np.cumsum(sizes))
        at = pa.array(np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], sizes))
        if pa.types.is_map(kind):
            keys, items = (_value_texts(x.take(at)) for x in (column.keys, column.items))
            return _joined_lists(column, starts, pc.binary_join_element_wise(keys, pc.fill_null(items, "null"), " -> "), "Map(")
        return _joined_lists(column, starts, _value_texts(column.values.take(at)), "WrappedArray(")
    if pa.types.is_struct(kind):
        return pc.if_else(column.is_valid(), _row_texts(column.flatten(), len(column)), pa.scalar(None, pa.string()))
    try:
        if pa.types.is_floating(kind):
            coded = column.dictionary_encode()  # a column often repeats its values
            return pa.array([_decimal_text(v, kind == pa.float32()) for v in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
        if pa.types.is_timestamp(kind):
            text = pc.strftime(column, "%Y-%m-%d %H:%M:%S")  # in the session's time zone; the seconds have a fraction
            fraction = kind.unit != "s"
            return pc.replace_substring_regex(text, r"(\.\d+?)0*$" if fraction else "$", r"\1" if fraction else ".0")
        return pc.cast(column, pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array([None if v is None else str(v) for v in column.to_pylist()], pa.string())


def _row_texts(columns, count: int):
    """``[v1,v2,...]`` for each row of some columns, nulls as ``null``."""
    import pyarrow as pa
    import pyarrow.compute as pc

    parts = [pc.fill_null(_value_texts(c), "null") for c in columns]
    if not parts:
        return pa.array(["[]"] * count, pa.string())
    return pc.binary_join_element_wise("[", pc.binary_join_element_wise(*parts, ","), "]", "")


def _render(batch, rendered: bool = False):
    """Each row of an Arrow batch as the library renders rows. ``rendered`` says that the one column already holds such lines."""
    return batch.column(0) if rendered else _row_texts(batch.columns, batch.num_rows)


def _trace_task(options: dict, epoch_id, iterator, streaming: bool = False) -> TraceReceipt:
    """Write one task attempt's lines; on failure end them with the abort marker."""
    import pyarrow as pa
    from pyspark import TaskContext

    ctx = TaskContext.get()
    pid, attempt = ctx.partitionId(), ctx.attemptNumber()
    job_id = options.get("job_id") or ctx.getLocalProperty("sql.streaming.queryId") or "unknown"
    # A batch write inside a micro-batch keeps its own epoch (none by default), as its receipts do.
    if streaming and ctx.getLocalProperty("streaming.sql.batchId") is not None:
        epoch_id = int(ctx.getLocalProperty("streaming.sql.batchId"))
    token = uuid.uuid4().hex
    path = options.get("path")
    out = TraceFile(path, job_id, epoch_id, pid, attempt, token) if path else None
    rows = 0
    try:
        for batch in iterator:
            texts = _render(batch, options.get("rendered") == "true")
            if out is not None:
                out.write(texts)
            else:
                for t in texts.to_pylist():
                    print(f"JobId: {job_id} | Partition: {pid}, AttemptNumber: {attempt} | *** {t} ***")
            rows += len(texts)
    except BaseException:
        if out is not None:
            out.write(pa.array([ABORT_MARKER], pa.string()))
            out.close()
        else:
            print(f"JobId: {job_id} | Partition: {pid}, AttemptNumber: {attempt} | *** {ABORT_MARKER} ***")
        raise
    if out is not None:
        out.close()
    return TraceReceipt(job_id, epoch_id, pid, attempt, token, rows)


def _finish(options: dict, mode: str, epoch_id, messages, status: str) -> None:
    """Record the receipts of a job or epoch commit/abort."""
    done = [m for m in messages if m is not None]
    job_id = options.get("job_id") or (done[0].job_id if done else "unknown")
    receipts = [
        {
            "mode": mode,
            "partition_id": m.partition_id,
            "attempt_number": m.attempt_number,
            "task_token": m.task_token,
            "row_count": m.row_count,
        }
        for m in done
    ]
    if status == "aborted" and not receipts:
        receipts = [{"mode": mode}]
    path = options.get("path")
    if path:
        write_receipts(path, job_id, epoch_id, status, receipts)
    else:
        where = "" if epoch_id is None else f" epoch {epoch_id}"
        print(f"Job {job_id}{where} {status} in mode {mode} with {len(receipts)} receipts: {receipts}")


def _epoch_option(options: dict):
    raw = options.get("epoch_id")
    return None if raw is None or raw == "" else int(raw)


class _TraceWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.options = options
        self.mode = options.get("mode") or ("Overwrite" if overwrite else "Append")
        self.epoch_id = _epoch_option(options)

    def write(self, iterator):
        return _trace_task(self.options, self.epoch_id, iterator)

    def commit(self, messages):
        _finish(self.options, self.mode, self.epoch_id, messages, "committed")

    def abort(self, messages):
        _finish(self.options, self.mode, self.epoch_id, messages, "aborted")


class _TraceStreamWriter(DataSourceStreamArrowWriter):
    # Spark creates this object again for every commit, so it holds no state
    # beyond the options and never mints ids.
    def __init__(self, options: dict, overwrite: bool):
        self.options = options
        self.mode = options.get("mode") or ("Complete" if overwrite else "Append")

    def write(self, iterator):
        return _trace_task(self.options, None, iterator, streaming=True)

    def commit(self, messages, batchId):
        _finish(self.options, self.mode, batchId, messages, "committed")

    def abort(self, messages, batchId):
        _finish(self.options, self.mode, batchId, messages, "aborted")


class _Receipts(AccumulatorParam):
    """The receipts of finished tasks, which the driver gets even if the write fails after them."""

    def zero(self, value):
        return []

    def addInPlace(self, value1, value2):
        return value1 + value2


def epoch_writer(spark: SparkSession, options: dict):
    """A ``foreachBatch`` function that sends rendered lines through the sink, with the sink's options.

    It leaves the same lines, markers and receipts as a write to ``format("trace")``; without an epoch,
    those of a batch write. For each write to a Python format, Spark starts Python processes next to the
    driver; this function needs none, so one driver can run many writes.
    """
    done = spark.sparkContext.accumulator([], _Receipts())

    def write_epoch(batch, epoch: int | None) -> None:
        def task(batches):
            done.add([_trace_task(options, epoch, batches)])
            return iter(())

        done.value = []
        try:
            batch.mapInArrow(task, "row_text string").collect()
        except BaseException:
            _finish(options, options["mode"], epoch, done.value, "aborted")
            raise
        # An input without partitions counts as one task without rows, as in Spark's own writes.
        receipts = done.value or [TraceReceipt(options["job_id"], epoch, 0, 0, uuid.uuid4().hex, 0)]
        _finish(options, options["mode"], epoch, receipts, "committed")

    return write_epoch


def check_unused(root: str, job_id: str) -> None:
    """Refuse a second batch write under one job id, since readers keep one commit per job and epoch."""
    fs, base = _filesystem(root)
    found = fs.get_file_info(pafs.FileSelector(f"{base}/receipts/job_id={job_id}", allow_not_found=True))
    if any(f.base_name.startswith("batch-committed-") for f in found):
        raise ValueError(f"job_id {job_id!r} has already written to {root!r}; take another for each write")


class TraceSink(DataSource):
    """The diagnostic sink by name: ``format("trace")`` for batch and streaming writes."""

    @classmethod
    def name(cls):
        return "trace"

    def _options(self) -> dict:
        opts = {k.lower(): v for k, v in dict(self.options).items()}
        if opts.get("job_id"):
            check_job_id(opts["job_id"])
        return opts

    def writer(self, schema: StructType, overwrite: bool):
        opts = self._options()
        if opts.get("job_id") and opts.get("path") and _epoch_option(opts) is None:
            check_unused(opts["path"], opts["job_id"])
        # One id per batch write, minted once on the driver.
        opts.setdefault("job_id", str(uuid.uuid4()))
        return _TraceWriter(opts, overwrite)

    def streamWriter(self, schema: StructType, overwrite: bool):
        return _TraceStreamWriter(self._options(), overwrite)


_REGISTERED: set[tuple[str, int]] = set()
_REGISTER_LOCK = threading.Lock()


def register(spark: SparkSession) -> None:
    """Register the ``sequence`` and ``trace`` formats with the session (once).

    This module is self-contained and is pickled by value, so the Python
    processes that run the connectors (on executors, and next to the driver
    for streaming sources) need nothing of this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    key = (spark.sparkContext.applicationId, id(spark))
    with _REGISTER_LOCK:
        if key in _REGISTERED:
            return
        spark.dataSource.register(SequenceSource)
        spark.dataSource.register(PacedSource)
        spark.dataSource.register(TraceSink)
        _REGISTERED.add(key)
