"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("assets", "provider_bars", "trade_prints", "bar_csv_lines", "dashboard_requests")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "replace") and hasattr(b, "replace") and hasattr(a, "tzinfo"):
        a = a.replace(tzinfo=None)
        b = b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-7) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if not _close(a, b, rel, abs_):
                bad.append((c, rg, re_))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatches:\n" + "\n".join(map(str, bad))
