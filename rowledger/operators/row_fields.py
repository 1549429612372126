"""Turning traced row texts back into typed fields using each job's input schema.

A line ``[v1,v2,...]`` is split on the commas that separate fields: commas
inside brackets, braces, parentheses or quotes belong to a value (JSON text,
arrays, nested rows). If a line still has more parts than the schema has
fields, the surplus commas belong to free text; they are given to the first
text field, and the line is marked ``ambiguous`` when the schema has several
text fields. Each field's text is then cast to its declared type; ``null``
is a null value.

The output is one row per (line, field), with the value in the typed column
that matches the field's type, because jobs with different schemas share the
trace.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from rowledger.functions.text import ABORT_MARKER

# Bracket pairs that enclose commas inside a value, and inside a type name.
VALUE_BRACKETS = "[]{}()"
TYPE_BRACKETS = "<>()"


def split_top_level(text: str, brackets: str = VALUE_BRACKETS) -> list[str]:
    """Split on commas outside brackets and quotes (one line, no outer brackets)."""
    openers, closers = set(brackets[0::2]), set(brackets[1::2])
    parts, depth, quote, start = [], 0, None, 0
    for i, ch in enumerate(text):
        if quote:
            if ch == quote and text[i - 1] != "\\":
                quote = None
        elif ch == '"':
            quote = ch
        elif ch in openers:
            depth += 1
        elif ch in closers and depth > 0:
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    return parts


@pandas_udf(T.ArrayType(T.StringType()))
def _split_fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else split_top_level(t))


def schema_fields_of(text: str | None) -> list[dict] | None:
    """Fields ``(name, type)`` of a ``struct<name:type,...>`` schema text, or None if unreadable.

    Types are kept as written (``bigint``, ``array<float>``, ``decimal(10,2)``).
    """
    if text is None:
        return None
    body = text.strip()
    if not (body.lower().startswith("struct<") and body.endswith(">")):
        return None
    inner = body[len("struct<"):-1]
    if not inner:
        return []
    fields = []
    for part in split_top_level(inner, TYPE_BRACKETS):
        name, sep, kind = part.partition(":")
        if not sep or not name.strip() or not kind.strip():
            return None
        fields.append({"name": name.strip(), "type": kind.strip().lower()})
    return fields


@pandas_udf(T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])))
def _schema_fields(texts: pd.Series) -> pd.Series:
    return texts.map(schema_fields_of)


def parse_fields(trace: DataFrame, sink_jobs: DataFrame) -> DataFrame:
    """One row per (trace line, schema field) with the field's text and typed value.

    No line is lost: one without a readable schema, or with another number of
    values, gives a single row with null field columns and ``parsed`` false.
    """
    import sys

    from pyspark import cloudpickle

    # The splitting UDF is shipped by value, so executors need nothing installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    jobs = sink_jobs.select("job_id", _schema_fields(F.col("input_schema")).alias("fields"))
    lines = (
        trace.where(F.col("row_text") != ABORT_MARKER)
        .join(jobs, "job_id", "left")
    )
    body = F.regexp_extract("row_text", r"(?s)^\[(.*)\]\z", 1)
    split = lines.select(
        "*",
        body.alias("_body"),
        F.when(F.col("row_text").rlike(r"(?s)^\[.*\]\z"), _split_fields(body)).alias("_parts"),
        F.size("fields").alias("_n"),
        F.filter(F.transform("fields", lambda f, i: F.when(f["type"] == "string", i)), lambda x: x.isNotNull()).alias(
            "_text_fields"
        ),
    )
    surplus = F.size("_parts") - F.col("_n")
    absorber = F.try_element_at("_text_fields", F.lit(1))
    # Re-join the surplus parts into the first text field.
    fixed = F.when(surplus <= 0, F.col("_parts")).when(
        absorber.isNotNull(),
        F.concat(
            F.slice("_parts", 1, absorber),
            F.array(F.concat_ws(",", F.slice("_parts", absorber + 1, surplus + 1))),
            F.slice("_parts", absorber + surplus + 2, F.col("_n")),
        ),
    )
    aligned = split.select(
        "*",
        fixed.alias("_values"),
        (surplus > 0).alias("_had_surplus"),
        ((surplus > 0) & (F.size("_text_fields") > 1)).alias("ambiguous"),
    )
    # A line that does not fit its schema comes back as one row without a field.
    fits = F.col("_values").isNotNull() & (F.size("_values") == F.col("_n"))
    exploded = aligned.select(
        "job_id", "epoch_id", "partition_id", "task_token", "row_text", "ambiguous",
        F.posexplode_outer(F.when(fits, F.arrays_zip("fields", "_values"))).alias("field_index", "z"),
    )
    value = F.when(F.col("z._values") != "null", F.col("z._values"))
    kind = F.col("z.fields.type")
    integral = kind.isin("bigint", "int", "smallint", "tinyint")
    fractional = kind.isin("double", "float") | kind.startswith("decimal")
    as_long = F.when(integral, value.try_cast("bigint"))
    as_double = F.when(fractional, value.try_cast("double"))
    as_bool = F.when(kind == "boolean", value.try_cast("boolean"))
    as_ts = F.when(kind.isin("timestamp", "timestamp_ntz"), value.try_cast("timestamp"))
    as_date = F.when(kind == "date", value.try_cast("date"))
    typed_ok = (
        value.isNull()
        | (integral & as_long.isNotNull())
        | (fractional & as_double.isNotNull())
        | ((kind == "boolean") & as_bool.isNotNull())
        | (kind.isin("timestamp", "timestamp_ntz") & as_ts.isNotNull())
        | ((kind == "date") & as_date.isNotNull())
        | (~(integral | fractional | kind.isin("boolean", "timestamp", "timestamp_ntz", "date")))
    )
    return exploded.select(
        "job_id",
        "epoch_id",
        "partition_id",
        "task_token",
        "row_text",
        F.col("field_index").cast("int").alias("field_index"),
        F.col("z.fields.name").alias("field_name"),
        kind.alias("field_type"),
        value.alias("value_text"),
        as_long.alias("value_long"),
        as_double.alias("value_double"),
        as_bool.alias("value_boolean"),
        as_ts.alias("value_timestamp"),
        as_date.alias("value_date"),
        F.coalesce(F.col("z").isNotNull() & typed_ok, F.lit(False)).alias("parsed"),
        F.coalesce("ambiguous", F.lit(False)).alias("ambiguous"),
    )
