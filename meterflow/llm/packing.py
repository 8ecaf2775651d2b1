"""Packing tokenised documents into training windows by minimum bin slack.

Each task tokenises its documents and cuts off full windows at once. What is
left of each document waits in a pool, counted by length. A window starts with
the longest piece of the pool; a subset-sum search over the counted lengths,
one bit per reachable sum, then finds the pieces that fill it closest to its
capacity, and walking back through the bit sets gives how many pieces of each
length to take. As long as the counts allow, the same choice fills further
windows.

The pool is packed when it is full and at the end of the task, so memory is
bounded, nothing is shuffled, and a lost task is simply run again.

Defined results: a null or empty text is its end id alone; rows that repeat are
packed as often as they occur; an empty table gives no pieces; other columns
are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterflow.llm.words import tokenizer_cache

WINDOW = 2048
POOL_PIECES = 8192
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to
    ``capacity`` as possible without passing it."""
    within = (1 << capacity + 1) - 1
    reachable, steps = 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        steps.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            wider = (reachable | reachable << length) & within
            if wider == reachable:
                break
            reachable = wider
        if reachable >> capacity & 1:
            break
    total, taken = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack_lengths(counts: dict[int, int], window: int) -> Iterator[tuple[dict[int, int], int]]:
    """Fillings (pieces of each length) and how many windows each fills, until
    ``counts`` is used up."""
    counts = {k: n for k, n in counts.items() if n}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        taken = best_fill({k: n for k, n in counts.items() if n}, window - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in taken.items())
        for k, n in taken.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        yield taken, times


class _Windows:
    """Pieces of one task on their way into numbered windows."""

    def __init__(self, window: int, task: int):
        self.window, self.next_id = window, task << 33
        self.pool, self.pooled = defaultdict(list), 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.window):
            piece = (doc_id, start, min(self.window, total - start), total, ids[4 * start : 4 * (start + self.window)])
            if piece[2] == self.window:
                self._place([piece])
            else:
                self.pool[piece[2]].append(piece)
                self.pooled += 1

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            self.rows.append((doc_id, start, length, total, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def pack(self) -> None:
        for taken, times in pack_lengths({k: len(v) for k, v in self.pool.items()}, self.window):
            for _ in range(times):
                self._place([self.pool[k].pop() for k, n in taken.items() for _ in range(n)])
        self.pool.clear()
        self.pooled = 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW, pool_pieces: int = POOL_PIECES) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence), ids (little-endian
    unsigned 32-bit integers). Pieces of a sequence are adjacent rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, windows = tokenizer_cache(tokenizer_file), _Windows(window, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                windows.add(doc_id, cache.encode_text(text.as_py()) + end)
                if windows.pooled >= pool_pieces:
                    windows.pack()
                if len(windows.rows) >= pool_pieces:
                    yield windows.take()
        windows.pack()
        yield windows.take()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
