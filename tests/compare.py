"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("squads", "contests", "player_lines", "series_results", "lol_matchups", "lol_averaged",
          "odds_pages", "offer_snapshots", "settled_offers", "name_aliases")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, Decimal):
        return float(v) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _sortable(x):
    if isinstance(x, float):
        return f"{x:.4e}"
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return repr(x)


def _key(row):
    return tuple((x is None, _sortable(x) if x is not None else "") for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def diff(df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first difference."""
    sc, sr = spark_rows(df) if not ordered else (df.columns, [tuple(_norm(v) for v in r) for r in df.collect()])
    if ordered:
        rel = con.sql(sql)
        dc, dr = list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    else:
        dc, dr = duck_rows(con, sql)
    if sc != dc:
        return f"columns differ: spark {sc} duckdb {dc}"
    if len(sr) != len(dr):
        return f"row counts differ: spark {len(sr)} duckdb {len(dr)}"
    for a, b in zip(sr, dr):
        if not _same(a, b):
            return f"first differing row:\n spark  {a}\n duckdb {b}"
    return None
