"""Words of whole Arrow batches as numpy arrays: where each word lies and a 64-bit hash of it.

A word is a longest run of characters other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Working on the UTF-8 bytes of many documents at once
costs a few array operations per byte instead of a Python object per word. Hashes depend on the
word alone, so every executor gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20  # bytes hashed at a time, which bounds the working arrays
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE + 1)
            up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
            if size > 8 * PIECE:
                return up, down
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs stay equal and others look independent."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values; one entry per starting place."""
    n = len(values)
    if n < width:
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * up[:n], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[:n - width + 1], width)


@dataclass
class Words:
    """Words of several documents, one after the other.

    ``first[d] .. first[d + 1]`` are the words of document ``d``; ``start`` and ``end`` are byte
    offsets into ``data``, the joined UTF-8 text of the documents.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def _pieces(data: np.ndarray, word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the text at white space into pieces of about ``PIECE`` bytes; no word is cut."""
    at, n = 0, len(data)
    while at < n:
        to = min(n, at + PIECE)
        while to < n and word[to - 1]:
            gap = np.flatnonzero(~word[to:to + PIECE])
            to = to + int(gap[0]) + 1 if len(gap) else min(n, to + PIECE)
        yield at, to
        at = to


def find_words(texts: pa.Array, lower: bool = False, letters: np.ndarray | None = None) -> Words:
    """Locate and hash the words of all texts; null counts as empty.

    ``lower`` folds A-Z first. ``letters`` (a table of 256 booleans) replaces the rule for which
    bytes belong to words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(buffer or b"", dtype=np.uint8)
    data = raw[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    if letters is None:
        letters = np.ones(256, dtype=bool)
        letters[list(SPACES)] = False
    word = letters[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts, ends, hashes = [], [], []
    for a, b in _pieces(data, word):
        inside = word[a:b]
        before = np.empty(b - a, dtype=bool)
        before[0], before[1:] = a > 0 and word[a - 1], inside[:-1]
        after = np.empty(b - a, dtype=bool)
        after[-1], after[:-1] = b < len(data) and word[b], inside[1:]
        s = np.flatnonzero(inside & (~before | edge[a:b]))
        e = np.flatnonzero(inside & (~after | edge[a + 1:b + 1])) + 1
        up, down = _POWERS.upto(b - a + 1)
        total = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + a)
        ends.append(e + a)
    start = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, dtype=np.int64)
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    return Words(data, start, end, hashed, np.searchsorted(start, bounds))


def chunks(batch: pa.RecordBatch, text: str, limit: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each; a longer text stands alone."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.asarray(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
