"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into paragraphs (lines, and sentences of long lines), and each
paragraph becomes a 64-bit digest. A sketch adds every digest to three of its
cells; a cell holds how many digests it got, their exclusive-or, and the
exclusive-or of their check values. Subtracting the sketches of two versions
cancels all paragraphs they share. Peeling then reads the remaining digests
from cells that hold a single one, removes them elsewhere, and goes on until
all cells are empty. If some stay full, the difference was too large for the
sketch, and both versions are sketched again with four times the cells.

The published fingerprint is the smallest sketch, as text. Likeness is the
share of paragraphs in common: 2 * common / (paragraphs of both).

All texts of a batch are sketched and peeled together as arrays.

Defined results: null equals empty, an empty text has no paragraphs, and two
empty texts have likeness 1; a paragraph that occurs again counts again; equal
texts have equal fingerprints.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

PARAGRAPH_END = re.compile(r"\n|(?<=[.!?;|])\s")
CELLS = 12
GROWTH = 4
TEXTS_AT_ONCE = 500


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 2**64 - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


class Digests:
    """Paragraph digests of many texts; ``owner`` is the text's number."""

    def __init__(self, digest: np.ndarray, owner: np.ndarray, n: int):
        self.digest, self.owner, self.n = digest, owner, n

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> Digests:
        found = [[xxh64_intdigest(p) for p in PARAGRAPH_END.split(t) if p] if t else [] for t in texts]
        counts = np.array([len(x) for x in found], np.int64)
        digest = np.fromiter((d for x in found for d in x), np.uint64, int(counts.sum()))
        owner = np.repeat(np.arange(len(texts)), counts)
        order = np.lexsort((digest, owner))
        digest, owner = digest[order], owner[order]
        # The second, third ... copy of a paragraph in a text gets a digest of its own.
        first = np.ones(len(digest), bool)
        first[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
        copy = np.arange(len(digest)) - np.maximum.accumulate(np.where(first, np.arange(len(digest)), 0))
        return cls(np.where(copy > 0, _mix(digest + copy.astype(np.uint64), 7), digest), owner, len(texts))

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.n)

    def only(self, texts: np.ndarray) -> Digests:
        """The digests of some texts, which are numbered anew."""
        number = np.full(self.n, -1)
        number[texts] = np.arange(len(texts))
        mine = number[self.owner] >= 0
        return Digests(self.digest[mine], number[self.owner[mine]], len(texts))


def _cells_of(digest: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    third = cells // 3
    picks = [_mix(digest, cells + i) % np.uint64(third) for i in range(3)]
    return np.stack([owner * cells + i * third + p.astype(np.int64) for i, p in enumerate(picks)])


def sketch(texts: Digests, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, key and check of every cell, ``cells`` for each text in turn."""
    count = np.zeros(texts.n * cells, np.int64)
    key, check = np.zeros(len(count), np.uint64), np.zeros(len(count), np.uint64)
    for at in _cells_of(texts.digest, texts.owner, cells):
        count += np.bincount(at, minlength=len(count))
        np.bitwise_xor.at(key, at, texts.digest)
        np.bitwise_xor.at(check, at, _mix(texts.digest, 1))
    return count, key, check


def peel(count: np.ndarray, key: np.ndarray, check: np.ndarray, cells: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only the first and only the second version holds, per
    text, and whether all of the text's cells came out empty."""
    left, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    look = np.flatnonzero(np.abs(count) == 1)
    while len(look):
        pure = look[(np.abs(count[look]) == 1) & (check[look] == _mix(key[look], 1))]
        owner, digest, sign = pure // cells, key[pure], count[pure]
        order = np.lexsort((digest, owner))
        owner, digest, sign = owner[order], digest[order], sign[order]
        new = np.ones(len(digest), bool)
        new[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
        owner, digest, sign = owner[new], digest[new], sign[new]
        left += np.bincount(owner[sign > 0], minlength=n)
        right += np.bincount(owner[sign < 0], minlength=n)
        at = _cells_of(digest, owner, cells)
        for row in at:
            np.subtract.at(count, row, sign)
            np.bitwise_xor.at(key, row, digest)
            np.bitwise_xor.at(check, row, _mix(digest, 1))
        look = np.unique(at)
        look = look[np.abs(count[look]) == 1] if len(digest) else look[:0]
    full = ((count != 0) | (key != 0)).reshape(n, cells).any(axis=1)
    return left, right, ~full


def likeness(a: Digests, b: Digests, cells: int = CELLS) -> np.ndarray:
    """Likeness of each text of ``a`` to the text of ``b`` with its number."""
    sizes = a.sizes(), b.sizes()
    only_a, todo = np.zeros(a.n, np.int64), np.arange(a.n)
    while len(todo):
        mine, theirs = a.only(todo), b.only(todo)
        x, y = sketch(mine, cells), sketch(theirs, cells)
        left, _, done = peel(x[0] - y[0], x[1] ^ y[1], x[2] ^ y[2], cells, len(todo))
        only_a[todo[done]] = left[done]
        todo, cells = todo[~done], cells * GROWTH
    total = sizes[0] + sizes[1]
    return np.where(total > 0, 2 * (sizes[0] - only_a) / np.maximum(total, 1), 1.0)


def fingerprints(texts: Digests, cells: int = CELLS) -> list[str]:
    count, key, check = (x.reshape(texts.n, cells) for x in sketch(texts, cells))
    rows = np.concatenate([count.astype("<u4").view(np.uint8), key.astype("<u8").view(np.uint8), check.astype("<u4").view(np.uint8)], axis=1)
    return [b64encode(row.tobytes()).decode() for row in rows]


def compare_versions(rows: DataFrame, text: str, versions: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The fingerprint of column ``text``, and for each column v of
    ``versions`` its fingerprint and likeness to ``text``.

    Columns: those of ``keep`` as they are, fingerprint, then v_fingerprint
    and near_v for each v.
    """
    added = [(f"{v}_fingerprint", f"near_{v}") for v in versions]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, TEXTS_AT_ONCE) for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
                own = Digests.of(batch.column("_text").to_pylist())
                out = [batch.column(c) for c in keep] + [pa.array(fingerprints(own), pa.string())]
                for i in range(len(versions)):
                    other = Digests.of(batch.column(f"_{i}").to_pylist())
                    out += [pa.array(fingerprints(other), pa.string()), pa.array(likeness(own, other))]
                yield pa.RecordBatch.from_arrays(out, [*keep, "fingerprint", *(c for pair in added for c in pair)])

    picked = rows.select(*keep, rows[text].alias("_text"), *(rows[v].alias(f"_{i}") for i, v in enumerate(versions)))
    kept = [f"`{c}` {kind}" for c, kind in rows.select(*keep).dtypes]
    return picked.mapInArrow(compare, ", ".join([*kept, "fingerprint string", *(f"`{f}` string, `{n}` double" for f, n in added)]))
