"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``sf_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.10g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, repr(type(x).__name__), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, _rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    records = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, _rows(records, cols)


def assert_same(df, con, sql: str, check_order: bool = False) -> None:
    """Same column names (in order) and the same multiset of rows; floats to 10 significant digits."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if not check_order:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    diffs = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: spark {diffs[0][0]} vs duckdb {diffs[0][1]}"
