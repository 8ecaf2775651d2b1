"""Small broker-record tables built by the tests. All rows are made up for
the tests."""

from __future__ import annotations

from meterflow.sources.tables import MESSAGES_SCHEMA


def message(name: str, ts: str, value) -> bytes:
    return f"('{name}', '{ts}', {value})".encode()


def records(spark, rows):
    """rows: (site, topic kind, partition, offset, name, 'yyyy-MM-dd HH:mm', value)
    or (site, topic kind, partition, offset, raw bytes or None)."""
    out = []
    for r in rows:
        site, kind, part, off = r[:4]
        value = message(*r[4:7]) if len(r) == 7 else r[4]
        key = None if site is None else site.encode()
        out.append((key, value, "sensors." + kind, part, off))
    return spark.createDataFrame(out, MESSAGES_SCHEMA)
