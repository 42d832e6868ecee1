"""Shared test helpers: DuckDB runs over the same tables and tolerant frame comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["price_lines", "trade_ticks", "quote_ticks", "listings", "market_holidays",
          "orders", "customer", "lineitem", "embeddings", "labels", "nation", "region",
          "supplier", "part", "events", "documents", "pages", "conversations"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] and str(a)[10:].strip("0: ") == str(b)[10:].strip("0: ")
    return a == b


def sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                rel: float = 1e-9, abs_: float = 1e-12, columns: list[str] | None = None) -> None:
    """Row-by-row comparison after sorting both sides by ``key``."""
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    ki = [columns.index(k) for k in key]
    a = sorted(_rows(actual, columns), key=lambda r: sort_key(tuple(r[i] for i in ki)))
    e = sorted(_rows(expected, columns), key=lambda r: sort_key(tuple(r[i] for i in ki)))
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if not _close(x, y, rel, abs_):
                bad.append((c, x, y, tuple(ra[i] for i in ki)))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
