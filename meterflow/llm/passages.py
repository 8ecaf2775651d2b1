"""Removal of repeated passages: every byte inside a string of ``LENGTH`` bytes
that also starts earlier in the corpus, in an earlier document or before in the
same one.

A string is filed under the smallest hash among its short grams, which equal
strings share. Successive strings under one hash form a segment of text. Only
segments whose hash occurs again are compared: they are brought together by
hash, in corpus order, and a suffix array of a bounded number of them at a time
shows which strings repeat. A segment that equals an earlier one repeats as a
whole, and a hash with a single text has nothing to compare, so neither gets
there. A hash with very many segments is worked through
piece by piece, and only segments that brought something new are carried on, so
memory follows distinct text and not the number of copies.

Around a passage that many documents share, the segments differ in each of them.
A hash with more than ``MANY`` different segments is therefore split into single
strings, each filed under a 64-bit hash of all its bytes. They spread over tasks,
travel without text and need no suffix array.

Defined results: null equals empty; a document is its doc_id and text, so rows
that repeat both are one document and have equal results; a null doc_id comes
first; documents shorter than ``LENGTH`` stay as they are; other columns are
never read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, decompress

from meterflow.llm.similar import mix
from meterflow.llm.suffixes import repeats_before, suffix_array
from meterflow.llm.tables import row_key
from meterflow.session import scratch_path

LENGTH = 100
GRAM = 32
SHARD_BYTES = 1 << 20
#: Different segments under one hash that are compared as they are.
MANY = 1000


def _grams(text: bytes) -> np.ndarray:
    """A hash of the gram at every start."""
    grams = mix(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1))
    width = 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + (grams[width:] ^ grams[width:] >> np.uint64(32))
        width *= 2
    return grams


def _strings(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the full strings at ``starts``, from the grams that cover them."""
    out = np.zeros(len(starts), np.uint64)
    for step in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + grams[starts + step])
    return out


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last start of successive strings filed under one hash,
    whether its gram occurs again in the text, and a hash of the segment's text."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool), np.zeros(0, np.int64))
    grams = _grams(text)
    least, span, wanted = mix(grams), 1, LENGTH - GRAM + 1
    ordered = np.sort(least)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    body = mix(_strings(grams, first) + mix(_strings(grams, last) + (last - first).astype(np.uint64))).view(np.int64)
    for i in np.flatnonzero(last - first > LENGTH).tolist():  # the strings at both ends leave out its middle
        body[i] = int.from_bytes(blake2b(text[first[i] : last[i] + LENGTH], digest_size=8).digest(), "little", signed=True)
    return least[first].view(np.int64), first, last, np.isin(least[first], repeated), body


def single_strings(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first start of every different string in a segment, and for
    every start whether its string starts earlier in the segment."""
    hashes, first = np.unique(_strings(_grams(text), np.arange(len(text) - LENGTH + 1)), return_index=True)
    again = np.ones(len(text) - LENGTH + 1, bool)
    again[first] = False
    return hashes.view(np.int64), first, again


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For every start of a full string in each piece, whether that string also
    starts earlier, in the piece or in one before it."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    full = np.arange(len(data)) <= np.repeat(ends, lengths) - LENGTH
    order = suffix_array(data, LENGTH)
    group = np.cumsum(~repeats_before(data, order, LENGTH)) - 1
    order, group = order[full[order]], group[full[order]]
    earliest = np.full(int(group[-1]) + 1, len(data))
    np.minimum.at(earliest, group, order)
    again = np.zeros(len(data), bool)
    again[order] = order != earliest[group]
    return [again[e - n : e - LENGTH + 1] for e, n in zip(ends, lengths)]


def _covered(starts: np.ndarray, at: int) -> Iterator[tuple[int, int]]:
    """Runs of bytes that repeated strings cover."""
    found = np.flatnonzero(starts)
    if len(found):
        cut = np.flatnonzero(np.diff(found) > LENGTH)
        for a, b in zip(found[np.append(0, cut + 1)], found[np.append(cut, len(found) - 1)]):
            yield at + int(a), at + int(b) + LENGTH


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """id, row and ``columns`` of ``docs`` with the text compressed, for shuffles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = ZstdCompressor(level=1).compress
        for batch in batches:
            texts = pa.array([squeeze(t.as_py().encode()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "packed"])

    return docs.select("id", "row", *columns, "text").mapInArrow(pack, ", ".join([*(f"{c} long" for c in ("id", "row", *columns)), "packed binary"]))


def _shared_segments(docs: DataFrame) -> DataFrame:
    """Segments and single strings that may be repeated: hash, again, id, row,
    first, length, text. The text of a single string is empty, as its hash tells
    it; a null text stands for bytes that are known to be repeated."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                found = [segments((t.as_py() or "").encode()) for t in batch.column("text")]
                counts = np.array([len(x[0]) for x in found])
                rows = np.repeat(np.arange(len(found)), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[0] for x in found])), batch.column("id").take(pa.array(rows)), batch.column("row").take(pa.array(rows)),
                     *(pa.array(np.concatenate([x[i] for x in found]).astype(np.int32)) for i in (1, 2)),
                     *(pa.array(np.concatenate([x[i] for x in found])) for i in (3, 4))], ["hash", "id", "row", "first", "last", "again", "body"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, rows = decompress(batch.column("packed")[i].as_py()), []
                for p in batch.column("parts")[i].as_py():
                    at, piece = p["first"], text[p["first"] : p["last"] + LENGTH]
                    if p["copy"]:
                        rows.append((p["body"] ^ at, False, at, len(piece), None))
                    elif not p["many"]:
                        rows.append((p["hash"], p["again"], at, len(piece), piece))
                    else:
                        hashes, first, again = single_strings(piece)
                        rows += [(h, False, at + f, LENGTH, b"") for h, f in zip(hashes.tolist(), first.tolist())]
                        rows += [(p["body"] ^ x, False, x, y - x, None) for x, y in _covered(again, at)]
                key, again, first, length, texts = zip(*rows)
                same = lambda name: pa.array([batch.column(name)[i].as_py()] * len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(again, pa.bool_()), same("id"), same("row"), pa.array(first, pa.int32()), pa.array(length, pa.int32()),
                     pa.array(texts, pa.binary())], ["hash", "again", "id", "row", "first", "length", "text"])

    found = docs.mapInArrow(cut, "hash long, id long, row long, first int, last int, again boolean, body long")
    counted = found.repartition("hash").selectExpr("*", "count(*) over (partition by hash) n")
    shared = counted.where("n > 1 or again").selectExpr("*", "rank() over (partition by hash, body order by id, row, first) > 1 copy")
    shared = shared.selectExpr("*", "count_if(not copy) over (partition by hash) different")
    shared = shared.where("copy or again or different > 1").selectExpr("*", f"different > {MANY} many")
    parts = shared.groupBy("id", "row").agg(F.collect_set(F.struct("hash", "first", "last", "again", "body", "copy", "many")).alias("parts"))
    texts = packed(docs).join(parts, ["id", "row"]).dropDuplicates(["id", "row"])
    return texts.mapInArrow(read, "hash long, again boolean, id long, row long, first int, length int, text binary")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated bytes per document (id, row): first, last (exclusive)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[tuple] = []  # segments of the current hash that brought new text
        waiting: list[tuple] = []
        held = 0

        def settle() -> pa.RecordBatch:
            nonlocal carried
            rows, first, texts = carried + waiting, {}, Counter()
            for i, row in enumerate(rows):
                if first.setdefault((row[0], row[6]), i) == i:
                    texts[row[0]] += 1
            unsure = [i for (key, _), i in first.items() if texts[key] > 1 or rows[i][1]]
            again = dict(zip(unsure, repeated_starts([rows[i][6] for i in unsure]))) if unsure else {}
            runs, fresh, last = [], [r for r in carried if r[0] == waiting[-1][0]], waiting[-1][0]
            for i, (key, _, doc, row, at, length, text) in enumerate(rows[len(carried):], len(carried)):
                if first[key, text] != i:
                    runs.append((doc, row, at, at + length))
                    continue
                if i in again:
                    runs += [(doc, row, a, b) for a, b in _covered(again[i], at)]
                if key == last and not (i in again and again[i].all()):
                    fresh.append(rows[i])
            carried = fresh
            columns = list(zip(*runs)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "row", "first", "last"])

        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("text")))
            if known.num_rows:
                first = known.column("first").cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [known.column("id"), known.column("row"), first, pc.add(first, known.column("length").cast(pa.int64()))], ["id", "row", "first", "last"])
            for row in zip(*(c.to_pylist() for c in batch.filter(pc.is_valid(batch.column("text"))).columns)):
                waiting.append(row)
                held += len(row[6]) or LENGTH
                if held >= SHARD_BYTES:
                    yield settle()
                    waiting, held = [], 0
        if waiting:
            yield settle()

    together = _shared_segments(docs).repartition("hash").sortWithinPartitions("hash", "id", "row", "first")
    return together.mapInArrow(compare, "id long, row long, first long, last long")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed), kept
    (the bytes left)."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, kept = [], []
            for text, runs in zip(batch.column("packed"), batch.column("runs")):
                text, parts, at, spans = decompress(text.as_py()), [], 0, 0
                for run in sorted((r["first"], r["last"]) for r in runs.as_py() or ()):
                    if run[0] > at or not spans:
                        parts.append(text[at : run[0]])
                        spans += 1
                    at = max(at, run[1])
                kept.append(b"".join(parts) + text[at:])
                figures.append((len(text), len(text) - len(kept[-1]), spans))
            columns = np.array(figures, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), row_key().alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
    path = scratch_path(docs.sparkSession, "repeated_passages")
    repeated_runs(keyed.select("id", "row", "text")).write.parquet(path)
    runs = docs.sparkSession.read.parquet(path).groupBy("id", "row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = packed(keyed, "doc_id").join(runs, ["id", "row"], "left").select("doc_id", "packed", "runs")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
