"""Order-insensitive comparison of query results with tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 4):+.4f}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time()
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _close(b, a, rel, abs_tol)
    return a == b


def diff_frames(
    actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9
) -> str | None:
    """None when both frames hold the same rows (any order), else a description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a, e = sorted(rows_of(actual), key=_key), sorted(rows_of(expected), key=_key)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            return f"row {i} differs:\n  actual   {ra}\n  expected {re_}"
    return None


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame as exact Python values (no float coercion)."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def duckdb_frame(con, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL and keep exact Python values."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)
