"""Comparing a Spark result with a DuckDB result as unordered row sets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

LANDED = ("watchlist", "deliveries", "vendor_bars", "csv_lines", "batch_downloads", "batch_rows")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT) else _norm(x) for x in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((2, str(v)))
    return key


def same(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
              abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows; the
    column names must match (order is ignored)."""
    problems = []
    if set(spark_pdf.columns) != set(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    cols = list(spark_pdf.columns)
    a = sorted(rows_of(spark_pdf, cols), key=_sort_key)
    b = sorted(rows_of(duck_pdf, cols), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        sa, sb = set(map(str, a)), set(map(str, b))
        problems += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
        problems += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
        return problems
    for ra, rb in zip(a, b):
        if not all(same(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
