"""Suffix arrays by induced sorting, on numpy arrays.

Suffixes are classified as smaller or larger than their successor. The leftmost
smaller ones are sorted first, by their substrings and then by the sequence of
those substrings; all others follow from them in two linear passes over the
buckets of first bytes. A bucket is handled as a whole, so a pass takes array
operations and no step per suffix.

Only the first ``depth`` bytes decide the order; suffixes equal that far may
stand in any order next to each other.
"""

from __future__ import annotations

import numpy as np

from meterflow.llm.similar import mix


def _spread(at: np.ndarray, text: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their bytes, in order."""
    if not len(at):
        return
    chars = text[at]
    order = np.argsort(chars, kind="stable")
    at, chars = at[order], chars[order]
    cuts = np.flatnonzero(np.concatenate([[True], chars[1:] != chars[:-1]]))
    for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
        into[chars[start]].append(at[start:end])


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    letters = int(text.max()) + 1
    planted, larger, rest = ([[] for _ in range(letters)] for _ in range(3))
    _spread(seeds, text, planted)

    def walk(c: int, mine: list[list[np.ndarray]], others: np.ndarray, kind: bool) -> None:
        """Places what precedes the suffixes of bucket ``c``."""
        found, now = [], _joined(mine[c])
        while len(now):
            found.append(now)
            before = now[now > 0] - 1
            before = before[smaller[before] == kind]
            same = text[before] == c
            _spread(before[~same], text, mine)
            now = before[same]
        before = others[others > 0] - 1
        _spread(before[smaller[before] == kind], text, mine)
        mine[c] = [_joined(found)]

    for c in range(letters):
        walk(c, larger, _joined(planted[c]), False)
    rest[0] = [np.array([len(text) - 1])]
    for c in reversed(range(letters)):
        walk(c, rest, larger[c][0][::-1], True)
    return np.concatenate([x for c in range(letters) for x in (larger[c][0], rest[c][0][::-1])])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (bytes), in order."""
    text = np.concatenate([data.astype(np.uint16) + 1, np.zeros(1, np.uint16)])
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    turn = changes[np.searchsorted(changes, np.arange(n - 1))]
    smaller = np.concatenate([text[turn] < text[turn + 1], [True]])
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(first) > 1:
        order = _induce(text, smaller, first)
        leftmost = np.zeros(n, bool)
        leftmost[first] = True
        order = order[leftmost[order]]
        # A substring runs to the next leftmost smaller suffix, its byte included.
        offset = np.arange(n, dtype=np.uint64) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [n]]))).astype(np.uint64)
        content = np.add.reduceat(mix(text.astype(np.uint64) + (offset << np.uint64(16))), first)
        content = mix(content + text[np.append(first[1:], n - 1)]) + np.diff(np.append(first, n)).astype(np.uint64)
        number = np.zeros(n, np.int64)
        number[first] = np.arange(len(first))
        named = number[order]
        ranks = np.zeros(len(first), np.int64)
        ranks[named] = np.cumsum(np.concatenate([[0], content[named][1:] != content[named][:-1]]))
        step = 1
        while step < depth and ranks.max() < len(first) - 1:  # a substring moves on by a byte at least
            pair = ranks * (len(first) + 1) + np.concatenate([ranks[step:] + 1, np.zeros(min(step, len(first)), np.int64)])
            by = np.argsort(pair, kind="stable")
            ranks[by] = np.cumsum(np.concatenate([[0], pair[by][1:] != pair[by][:-1]]))
            step *= 2
        first = first[np.argsort(ranks, kind="stable")]
    return _induce(text, smaller, first)[1:]


def repeats_before(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order`` whether it shares its first ``length`` bytes
    (at least 8) with the suffix before it.

    The comparison runs in text order, where neighbours share most of what
    they have in common.
    """
    n = len(data)
    words = np.zeros(n, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + n]
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    at = np.flatnonzero((previous >= 0) & (np.arange(n) <= n - length) & (previous <= n - length))
    for i in [*range(0, length - 8, 8), length - 8]:
        at = at[words[at + i] == words[previous[at] + i]]
    same = np.zeros(n, bool)
    same[at] = True
    return same[order]
