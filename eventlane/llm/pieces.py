"""Token ids of whole texts through a table of text pieces already encoded.

Tokenizers that split on white space before merging never join text across
the point where a run of white space begins. So a text's ids are the ids of
its pieces (a run of white space and the word after it) in a row, and each
distinct piece needs encoding once for each worker process.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from itertools import chain

import numpy as np

from eventlane.llm import scan

#: Pieces held by a worker; a full table is begun anew, which changes no result.
MOST_PIECES = 1_500_000
_AT_ONCE = 10_000

# Last bytes that white space beyond ASCII may end in, and the bytes before them.
_LAST = np.zeros(256, bool)
_LAST[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_BEFORE = np.zeros(256, bool)
_BEFORE[[0xC2, 0x80, 0x81, 0x9A]] = True
_SPACE_LIKE = scan.SPACE.copy()
_SPACE_LIKE[0x1C:0x20] = True


def version(path: str) -> str:
    """A digest that changes with the tokenizer file or the library."""
    import tokenizers

    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + tokenizers.__version__.encode()).hexdigest()


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each non-empty row's first byte, and where white
    space begins after a byte that surely isn't white space."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    part = data[lo:hi]
    begins = scan.SPACE[part]
    before = _SPACE_LIKE[part]
    before[1:] |= _LAST[part[1:]] & _BEFORE[part[:-1]]
    begins[1:] &= ~before[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0] - lo
    begins[rows] = True
    return np.flatnonzero(begins) + lo


class PieceTable:
    """Ids of pieces by hash; grows as texts are encoded."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.key = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i = np.searchsorted(self.key, keys)
        i[i == len(self.key)] = 0
        return i, (self.key[i] == keys if len(self.key) else np.zeros(len(keys), bool))

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> None:
        ids: list[list[int]] = []
        for i in range(0, len(start), _AT_ONCE):  # the library's encodings take far more memory than their ids
            spans = zip(start[i : i + _AT_ONCE].tolist(), end[i : i + _AT_ONCE].tolist())
            texts = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in spans]
            ids += [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))])
        where = np.searchsorted(self.key, keys)  # both are sorted
        self.key = np.insert(self.key, where, keys)
        self.at = np.insert(self.at, where, at)
        self.size = np.insert(self.size, where, size)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each piece, its place and length in ``self.ids``; and the index of
        each document's first piece, with the number of pieces added."""
        start = cuts(data, offsets)
        end = np.append(start[1:], offsets[-1])
        keys, one, which = np.unique(scan.span_hashes(data, start, end, scan.AS_IS), return_index=True, return_inverse=True)
        i, known = self._find(keys)
        if not known.all():
            if len(self.key) + len(keys) > MOST_PIECES:
                self._clear()
                known = np.zeros(len(keys), bool)
            new = one[~known]
            self._learn(data, start[new], end[new], keys[~known])
            i, _ = self._find(keys)
        i = i[which]
        return self.at[i], self.size[i], np.searchsorted(start, offsets)


@lru_cache(2)
def piece_table(path: str) -> PieceTable:
    """The worker process's table for a tokenizer file."""
    return PieceTable(path)
