"""Helpers for stream tests: replay a table of broker records as files in
offset order and compare stream tables with batch results."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_by_offset(table_path: str, out_dir: str, parts: int) -> list[str]:
    """Write the records as ``parts`` files holding consecutive offset ranges,
    oldest first, so a file stream takes them in arrival order."""
    t = pq.read_table(table_path)
    hi = pc.max(t["offset"]).as_py() + 1
    step = max(1, -(-hi // parts))
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(t["offset"], i * step), pc.less(t["offset"], (i + 1) * step))
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(t.filter(mask), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    time.sleep(0.01)
    return paths


def rows(df, cols=None):
    from collections import Counter
    cols = cols or df.columns
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(round(v, 6) if isinstance(v, float) else v for v in r)] += 1
    return out
