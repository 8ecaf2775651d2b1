"""Byte-level BPE through a sentencepiece model built from a rank file.

The model is written straight from the vocabulary: every byte becomes one
letter, every entry a piece whose score is its negative rank, so the best-scored
merge is the one with the lowest rank, and normalisation is the identity.
sentencepiece then merges each match of the split pattern alone, and ids equal
ranks. Decoding looks up the bytes of each id.

Defined results: a null text is empty and has no ids; rows that repeat are
encoded alike; any text decodes to its exact UTF-8 bytes; other columns are
never read.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.words import PieceCache

#: Splits a text into the parts that are merged separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is the letter FIRST_LETTER + b inside the model.
FIRST_LETTER = 0x100
_LETTERS = {b: FIRST_LETTER + b for b in range(256)}

# Field numbers and values of the model format.
NORMAL, UNKNOWN = 1, 2
BPE = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int) -> bytes:
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_LETTERS)


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks.

    Ranks have to run from 0 without gaps; the unknown piece comes last.
    """
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [(letters(t), -float(i), NORMAL) for i, t in enumerate(tokens)] + [("<unk>", 0.0, UNKNOWN)]
    out = b"".join(
        _field(1, _field(1, piece.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _field(3, kind))
        for piece, score, kind in pieces)
    trainer = _field(3, BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return out + _field(2, trainer) + _field(3, normalizer)


class BytePairCodec:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.ranks = ranks
        self.tokens = np.array(sorted(ranks, key=ranks.__getitem__), object)
        self.model = SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.split = regex.compile(PATTERN).findall
        self.cache = PieceCache(self._encode)

    def _encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.split(text):
            token = part.encode("utf-8")
            whole = self.ranks.get(token)
            ids += self.model.encode(letters(token)) if whole is None else [whole]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.cache.encode_text(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


@lru_cache(maxsize=1)
def codec_of(ranks_file: str) -> BytePairCodec:
    """The codec of this process, which later tasks go on using."""
    return BytePairCodec(read_ranks(ranks_file))


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document its ids and the bytes that they decode to.

    Columns: doc_id, ids (array of int), decoded (binary).
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks_file)
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [codec.encode(text.as_py()) for text in rows.column("text")]
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                     pa.array([codec.decode(x) for x in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(code, "doc_id long, ids array<int>, decoded binary")
