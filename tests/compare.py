"""Helpers to compare Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from loomkit.plans import  titles
TABLES = [
    "page_elements", "crawled_pages", "element_texts", "element_lines", "hvac_lines",
    "system_probes", "connection_lines", "labeled_lines", "vector_lines",
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _connect(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_types(tables_dir: str, sql: str) -> list[str]:
    """DuckDB type names of the result columns of ``sql``."""
    return [r[1] for r in _connect(tables_dir).execute(f"DESCRIBE {sql}").fetchall()]


def duckdb_rows(tables_dir: str, sql: str):
    con = _connect(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
