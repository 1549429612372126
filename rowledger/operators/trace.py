"""Which trace lines count: joining the trace to the commit receipts.

A line counts when its task attempt's ``task_token`` appears on a receipt with
status ``committed`` for the same job and epoch (a null epoch, a batch write,
matching null). Abort markers never count, lines without a token cannot be
matched, and exact repeats of a line count once.

The receipts side is one row per task, far smaller than the trace, but it still
grows with the number of tasks, so the join strategy is left to the optimizer's
size estimates (and adaptive execution) rather than forced to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowledger.functions.text import ABORT_MARKER


def norm_status(col: str | Column = "status") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def committed_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts whose status (trimmed, any case) is ``committed``."""
    return receipts.where(norm_status() == "committed")


def committed_tokens(receipts: DataFrame) -> DataFrame:
    """Distinct ``(job_id, epoch_id, task_token)`` of committed receipts."""
    return (
        committed_receipts(receipts)
        .where(F.col("task_token").isNotNull())
        .select("job_id", "epoch_id", "task_token")
        .distinct()
    )


def committed_trace(trace: DataFrame, receipts: DataFrame, distinct: bool = True, by_token: bool = False) -> DataFrame:
    """Trace lines that a commit counted, columns unchanged.

    With ``distinct`` (the default, for ingested logs where a line can be
    delivered twice) exact repeats count once. The sink's own tables hold every
    line exactly as written, so reading them back keeps repeats: two equal
    input rows are two lines.

    With ``by_token`` lines meet their receipts by job and token alone, and epochs are compared within
    each pair. A join that deals lines out then leaves repeats together: one shuffle instead of two.
    """
    tokens = committed_tokens(receipts).alias("c")
    lines = trace.where(F.col("task_token").isNotNull() & (F.col("row_text") != ABORT_MARKER)).alias("t")
    same_epoch = F.col("t.epoch_id").eqNullSafe(F.col("c.epoch_id"))
    if by_token:
        same_epoch = F.coalesce(F.col("t.epoch_id") == F.col("c.epoch_id"), F.col("t.epoch_id").isNull() & F.col("c.epoch_id").isNull())
    cond = (F.col("t.job_id") == F.col("c.job_id")) & (F.col("t.task_token") == F.col("c.task_token")) & same_epoch
    out = lines.join(tokens, cond, "left_semi").select(*[F.col(f"t.{c}") for c in trace.columns])
    return out.distinct() if distinct else out
