"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Documents are tokenised in ascending doc_id order. A segment holds a run of
whole documents and stores

- ``start``: the tokens before it in its part of the files,
- ``vocabulary``: the token ids it uses, most frequent first,
- ``control``: two bits per token, the bytes that its rank takes less one,
- ``data``: the ranks, little endian, in one to four bytes each,

so frequent tokens take one byte. Control bytes are apart from the data: a
reader looks up the lengths of four tokens per control byte in a table and
gathers all ranks at once. Every segment ranks all its own tokens, so writing
takes a single pass and a segment can be read alone. Segments are rows of
Parquet files, which any store that Spark reaches can hold.

Defined results: a null text is empty and keeps only its end id; rows that
repeat are written as often as they occur, null ids first; an empty table gives
no segments; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import in_id_order
from meterflow.llm.words import tokenizer_cache

SEGMENT_TOKENS = 1 << 20
SEGMENT_SCHEMA = "part int, start long, doc_ids array<long>, lengths array<long>, vocabulary binary, control binary, data binary"
#: Bytes taken by each of the four tokens that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(vocabulary, control, data) of an array of token ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[vocabulary] = np.arange(len(vocabulary))
    ranks = rank_of[ids]
    extra = (ranks >> 8 > 0).astype(np.uint8) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = extra
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return vocabulary.astype("<u4").tobytes(), np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids that ``encode_ids`` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ends = np.cumsum(lengths)
    packed = np.frombuffer(data + bytes(4), np.uint8)
    ranks = packed[ends - lengths].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        if not len(longer):
            break
        ranks[longer] |= packed[ends[longer] - lengths[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(vocabulary, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Tokenise ``docs`` into segments below ``path``, each text followed by ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, start = tokenizer_cache(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = (part, start, doc_ids, [len(t) // 4 for t in texts], *encode_ids(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()))],
                ["part", "start", "doc_ids", "lengths", "vocabulary", "control", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                texts.append(cache.encode_text(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= segment_tokens:
                    yield segment()
                    start, doc_ids, texts, held = start + held, [], [], 0
        if doc_ids:
            yield segment()

    ordered = in_id_order(docs, "doc_id", "text")
    ordered.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start (tokens of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths, *coded = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(np.array(lengths, np.int64))
                ids = decode_ids(*coded, int(ends[-1])).astype("<u4").tobytes()
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(texts), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(ends - lengths + start),
                     pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One small row per written part, so the window and the broadcast stay small at any size.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = files.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
