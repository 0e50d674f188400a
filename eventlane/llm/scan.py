"""Text columns read as byte arrays: words and other spans with 64-bit hashes.

Arrow keeps a text column as one UTF-8 buffer with offsets, so numpy can find
and hash the words of thousands of documents at once without making a Python
string of any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins in them, with the
    end of the last row added. A null reads as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def row_groups(offsets: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text each, or of one row."""
    lo, rows = 0, len(offsets) - 1
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most_bytes, "right")) - 1)
        yield lo, hi
        lo = hi


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(_CHUNK + 1, _BASE, np.uint64)
    down = np.full(_CHUNK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes after the byte mapping ``fold``. The
    spans ascend and don't overlap. Works through a chunk of bytes at a time,
    so its memory doesn't grow with the text."""
    out = np.empty(len(starts), np.uint64)
    up, down = _powers()
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _CHUNK, "right"))
        if j <= i:  # one span longer than a chunk
            text = fold[data[base : ends[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
            i += 1
            continue
        part = fold[data[base : ends[j - 1]]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    #: the index of each document's first word, with the number of words added
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``is_word`` holds, within each row."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(hi - lo + 2, bool)
    inside[1:-1] = is_word[data[lo:hi]]
    edges = inside[1:] != inside[:-1]
    rows = offsets[1:-1] - lo
    joined = rows[inside[rows] & inside[rows + 1]]  # a run that crosses from one row into the next
    joined = np.unique(joined[(joined > 0) & (joined < hi - lo)])
    at = np.flatnonzero(edges)
    start, end = at[::2], at[1::2]
    if len(joined):
        start, end = np.sort(np.concatenate([start, joined])), np.sort(np.concatenate([end, joined]))
    start, end = start + lo, end + lo
    return Words(start, end, np.searchsorted(start, offsets))


def spread(first: np.ndarray) -> np.ndarray:
    """For each item the index of its document, from the documents' first items."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each document's values; 0 for a document without any."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
