"""Compare a Spark result with a DuckDB statement over the same tables.

Used by the tests: rows are compared as multisets, doubles to a relative
tolerance, timestamps as UTC instants.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

TABLES = ("sensor_messages", "capture_lines", "series_catalog", "stored_points", "consumer_offsets", "events", "fault_messages")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "is_integer") and not isinstance(v, bool):  # Decimal
        return float(f"{float(v):.{digits}g}")
    return v


def normalise(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(df, tables_dir: str, sql: str, digits: int = 10) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_rows(df, cols)
    a, b = normalise(got, digits), normalise(expected, digits)
    return a - b, b - a
