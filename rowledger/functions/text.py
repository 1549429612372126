"""Row texts: how generated rows read, how the sink renders rows, and parsing back.

Generator row formats (the numbered-row sources print exactly these):

* batch:        ``Partition: {p} || Row {r} of {R}``
* micro-batch:  ``Partition: {p} || Row {n} in range of ({"rowNum":{lo}} through {"rowNum":{hi}}]``
* continuous:   ``Partition: {p} || Row {n} in range of {start} and {end}``

The sink renders a row as ``[v1,v2,...]``: values cast to text by Spark, no
spaces added, nulls written as ``null``, timestamps with at least one digit of
their fraction. Nested values read as Scala prints them: ``WrappedArray(a, b)`` for an
array, ``[a,b]`` for a struct and ``Map(k -> v)`` for a map. A task attempt that fails ends its trace
with the marker line ``>>> ABORTED <<<``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The line a failed task attempt ends its trace with.
ABORT_MARKER = ">>> ABORTED <<<"

# Rows a source reading past its end used to emit instead of data.
PLACEHOLDERS = ("<empty>", "<Empty result>")

# Patterns of the two streaming generator texts; groups are (p, n, lo, hi) and
# (p, n, start, end). Row numbers and the continuous bounds may be negative. They
# end with \z, since $ would also accept a line break after the text.
MICROBATCH_TEXT_PATTERN = (
    r'^Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of '
    r'\(\{"rowNum":([0-9]+)\} through \{"rowNum":([0-9]+)\}\]\z'
)
CONTINUOUS_TEXT = r"Partition: ([0-9]+) \|\| Row (-?[0-9]+) in range of (-?[0-9]+) and (-?[0-9]+)"
CONTINUOUS_TEXT_PATTERN = rf"^{CONTINUOUS_TEXT}\z"


def _s(c: Column) -> Column:
    return c.cast("string")


def batch_row_text(p: Column, r: Column, rows_per_partition: Column) -> Column:
    return F.concat(
        F.lit("Partition: "), _s(p), F.lit(" || Row "), _s(r), F.lit(" of "), _s(rows_per_partition)
    )


def microbatch_row_text(p: Column, n: Column, lo: Column, hi: Column) -> Column:
    return F.concat(
        F.lit("Partition: "),
        _s(p),
        F.lit(" || Row "),
        _s(n),
        F.lit(' in range of ({"rowNum":'),
        _s(lo),
        F.lit('} through {"rowNum":'),
        _s(hi),
        F.lit("}]"),
    )


def continuous_row_text(p: Column, n: Column, start: Column, end: Column) -> Column:
    return F.concat(
        F.lit("Partition: "),
        _s(p),
        F.lit(" || Row "),
        _s(n),
        F.lit(" in range of "),
        _s(start),
        F.lit(" and "),
        _s(end),
    )


def _value_text(value: Column, kind: T.DataType) -> Column:
    """A value as the sink writes it; a null stays null."""
    inner = lambda part, own: F.coalesce(_value_text(part, own), F.lit("null"))
    if isinstance(kind, T.ArrayType):
        parts = F.transform(value, lambda v: inner(v, kind.elementType))
        return F.concat(F.lit("WrappedArray("), F.array_join(parts, ", "), F.lit(")"))
    if isinstance(kind, T.MapType):
        entry = lambda e: F.concat(inner(e["key"], kind.keyType), F.lit(" -> "), inner(e["value"], kind.valueType))
        return F.concat(F.lit("Map("), F.array_join(F.transform(F.map_entries(value), entry), ", "), F.lit(")"))
    if isinstance(kind, T.StructType):
        fields = F.concat_ws(",", *[inner(value.getField(f.name), f.dataType) for f in kind.fields])
        return F.when(value.isNotNull(), F.concat(F.lit("["), fields, F.lit("]")))
    text = value.cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
    return text


def render_row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """``[v1,v2,...]`` of the given columns (all by default), nulls as ``null``."""
    names = list(columns) if columns is not None else df.columns
    parts = [F.coalesce(_value_text(df[name], df.select(df[name]).schema[0].dataType), F.lit("null")) for name in names]
    if not parts:
        return F.lit("[]")
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def parse_generator_text(text: Column) -> Column:
    """Parse a landed generator row into a struct.

    Fields: ``source`` (``microbatch``, ``continuous``, ``placeholder`` or
    ``other``), ``partition`` INT, ``row`` BIGINT, ``range_lo`` and ``range_hi``
    BIGINT (lo/hi of a micro-batch row, start/end of a continuous row).
    """
    is_micro = text.rlike(MICROBATCH_TEXT_PATTERN)
    is_cont = text.rlike(CONTINUOUS_TEXT_PATTERN)

    def group(i: int) -> Column:
        return F.when(is_micro, F.regexp_extract(text, MICROBATCH_TEXT_PATTERN, i)).when(
            is_cont, F.regexp_extract(text, CONTINUOUS_TEXT_PATTERN, i)
        )

    source = (
        F.when(is_micro, F.lit("microbatch"))
        .when(is_cont, F.lit("continuous"))
        .when(text.isin(*PLACEHOLDERS), F.lit("placeholder"))
        .otherwise(F.lit("other"))
    )
    return F.struct(
        source.alias("source"),
        group(1).try_cast("int").alias("partition"),
        group(2).try_cast("bigint").alias("row"),
        group(3).try_cast("bigint").alias("range_lo"),
        group(4).try_cast("bigint").alias("range_hi"),
    )
