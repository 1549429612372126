"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm_value(rec[c]) for c in columns))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns=None) -> None:
    """Multiset equality of the Spark result and the SQL result, by column name."""
    cols = columns or spark_df.columns
    ours = [r.asDict(recursive=True) for r in spark_df.select(*cols).collect()]
    theirs = duck(data_dir, sql).to_dict("records")
    a = sorted(rows_of(ours, cols), key=_sort_key)
    b = sorted(rows_of(theirs, cols), key=_sort_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_ours = [r for r in a if r not in sb][:5]
        only_theirs = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"row sets differ: ours={len(a)} sql={len(b)}\n"
            f"only in ours: {only_ours}\nonly in sql: {only_theirs}"
        )
