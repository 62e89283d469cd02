"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "replace") and hasattr(b, "replace") and not isinstance(a, str):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, con, sql: str, key: list[str], columns: list[str] | None = None,
                rel: float = 1e-9):
    columns = columns or spark_df.columns
    got = [r.asDict() for r in spark_df.select(*columns).collect()]
    exp_df = con.sql(sql).df()
    exp = exp_df.to_dict("records")
    missing = [c for c in columns if c not in exp_df.columns]
    assert not missing, f"oracle lacks columns {missing}"
    g = {tuple(_norm(r[k]) for k in key): r for r in got}
    e = {tuple(_norm(r[k]) for k in key): r for r in exp}
    assert len(g) == len(got), "duplicate keys in Spark result"
    assert set(g) == set(e), (
        f"key sets differ: only spark {list(set(g) - set(e))[:3]}, only oracle {list(set(e) - set(g))[:3]}"
    )
    bad = []
    for k, gr in g.items():
        er = e[k]
        for c in columns:
            a, b = _norm(gr[c]), _norm(er[c])
            if not _close(a, b, rel=rel):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(got)


def _round(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, tuple):
        return tuple(_round(x) for x in v)
    return v


def assert_same_multiset(spark_df, con, sql: str, columns: list[str] | None = None):
    """Row multisets equal (for results without a unique key)."""
    from collections import Counter

    columns = columns or spark_df.columns
    got = Counter(
        tuple(_round(_norm(r[c])) for c in columns)
        for r in (x.asDict() for x in spark_df.select(*columns).collect())
    )
    exp = Counter(
        tuple(_round(_norm(r[c])) for c in columns) for r in con.sql(sql).df().to_dict("records")
    )
    assert got == exp, f"only spark: {list((got - exp).items())[:3]}, only oracle: {list((exp - got).items())[:3]}"
    return sum(got.values())


def assert_frames_close(got_df, exp_df, key: list[str], rel: float = 1e-9):
    """Two Spark results equal by key, doubles within a relative tolerance."""
    columns = exp_df.columns
    g = {tuple(_norm(r[k]) for k in key): r for r in (x.asDict() for x in got_df.select(*columns).collect())}
    e = {tuple(_norm(r[k]) for k in key): r for r in (x.asDict() for x in exp_df.collect())}
    assert set(g) == set(e), f"keys differ: {list(set(g) ^ set(e))[:3]}"
    bad = [(k, c) for k in g for c in columns if not _close(_norm(g[k][c]), _norm(e[k][c]), rel=rel)]
    assert not bad, bad[:5]
