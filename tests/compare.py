"""Multiset comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["change_feed", "virtual_order", "pay_order", "brand_partner", "profit_record_prior", "source_catalog"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # Sums of floats differ in the last bits between engines; compare to 1e-6.
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, base_dir: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(base_dir, sql)
    got_rows = [tuple(r) for r in df.select(*cols).collect()] if set(cols) <= set(df.columns) else None
    if got_rows is None:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    if list(df.columns) != cols:
        return False, f"column order differs: spark {df.columns} vs sql {cols}"
    a, b = normalise(got_rows), normalise(expected)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only in spark {only_spark}; only in sql {only_sql}")
