"""Encoding whole texts piece by piece, with a cache of pieces.

Byte-level BPE vocabularies merge only inside the matches of a split pattern,
and their pattern always starts a new match at a space between two visible
characters. A text can thus be cut there and each piece encoded once per worker process:
most pieces of a corpus repeat, and looking one up costs a small part of
encoding it. Runs of white space that hold an inner space are the one place
where cutting would change matches; a text with such a run goes to the encoder
whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: A space, perhaps other white space, and a space again.
_WIDE_GAP = re.compile(r" \s* ")
#: Letters and then punctuation: a match of the pattern ends between them.
_WORD_AND_REST = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?][^ ]*)")
#: Pieces that a worker process remembers; later ones are encoded each time they occur.
CACHED_PIECES = 800_000


class PieceCache(dict):
    """Piece without its leading space -> its ids as little-endian uint32 bytes."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode
        self.rests: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if parts := _WORD_AND_REST.fullmatch(piece):
            return self[parts[1]] + self._rest(parts[2])
        ids = self._ids(" " + piece)
        if len(self) < CACHED_PIECES and len(piece) < 100:
            self[piece] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def _rest(self, text: str) -> bytes:
        ids = self.rests.get(text)
        if ids is None:
            ids = self._ids(text)
            if len(self.rests) < CACHED_PIECES // 4 and len(text) < 100:
                self.rests[text] = ids
        return ids

    def encode_text(self, text: str | None) -> bytes:
        """Ids of the whole text (null: none) as little-endian uint32 bytes."""
        if not text:
            return b""
        if _WIDE_GAP.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        if not first:  # the text starts with a space, which is part of the next piece
            return b"".join(map(self.__getitem__, rest))
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


def tokenizer_encoder(path: str) -> Callable[[str], list[int]]:
    """``encode`` of a tokenizers file; strings of special tokens are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def tokenizer_cache(path: str) -> PieceCache:
    """The cache of this process, which later tasks go on using."""
    return PieceCache(tokenizer_encoder(path))
