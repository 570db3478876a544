"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["districts", "wellbeing", "gdp", "passengers", "digits", "emails", "readings",
          "transitions", "record_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                import datetime as _dt
                v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x, digits) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(records: list[tuple], digits: int) -> list[tuple]:
    out = [tuple(_norm_value(x, digits) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(spark_df, sql: str, root: str, digits: int = 6) -> None:
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(want_raw, digits - 2)
    got = rows_of([tuple(r) for r in spark_df.collect()], digits - 2)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    got_full = {}
    for a, b in zip(got, want):
        assert same_row(a, b), f"first difference: {a} != {b}"


def same_row(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-3, abs_tol=1e-6):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not same_row(x, y):
                return False
        elif x != y:
            return False
    return True
