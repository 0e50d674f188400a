"""Find benchmark passages in documents by multi-pattern search.

A window of ``window`` consecutive words of a benchmark item is a pattern; an
item of fewer words is one pattern by itself. The search is Wu and Manber's,
over words instead of characters: a shift table, indexed by the hash of the
last two words under the cursor, says how many words can be skipped because no
pattern can end there; where it says none, the bucket of patterns with those
last words is searched, and the words themselves are compared. Cursors of many
stretches of text advance together as one numpy array.
"""

from __future__ import annotations

import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.llm import scan
from eventlane.llm.tables import added, staged

WORD = np.zeros(256, bool)
WORD[0x30:0x3A] = WORD[0x41:0x5B] = WORD[0x61:0x7B] = WORD[0x80:] = True

_GROUP_BYTES = 2 << 20
_STRETCH = 128
_BITS = 18
#: Patterns held by a task at once; more are searched for in further passes.
MOST_PATTERNS = 200_000

_SPAN = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(_SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def item_words(text: str | None) -> list[bytes]:
    """An item's words as they are compared: ASCII letters in lower case."""
    lowered = (text or "").encode().translate(bytes(scan.LOWER))
    return re.findall(rb"[0-9a-z\x80-\xff]+", lowered)


def count_item_words(text: Column) -> Column:
    """How many words :func:`item_words` finds in a text."""
    return F.regexp_count(text, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))


class Patterns(NamedTuple):
    """Patterns of one length in words, in the order of their suffix hashes."""

    length: int
    shift: np.ndarray
    suffix: np.ndarray
    whole: np.ndarray
    words: list[tuple[bytes, ...]]
    items: list[list[str]]


def _block(h: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words that end at ``at``."""
    out = h[at]
    return scan.mix(out + h[at - 1] * np.uint64(31)) if width == 2 else out


def _whole(h: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out = scan.mix(out * np.uint64(31) + h[at - length + 1 + k])
    return out


def build(items: list[tuple[str, list[bytes]]], window: int) -> list[Patterns]:
    """Search tables for the items' windows, one set for each pattern length."""
    owners: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for name, words in items:
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(name)
    out = []
    for length, found in sorted(owners.items()):
        patterns, width = list(found), min(2, length)
        data = np.frombuffer(b" ".join(itertools.chain.from_iterable(patterns)) + b" ", np.uint8)
        end = np.flatnonzero(data == 32)
        h = scan.span_hashes(data, np.append(0, end[:-1] + 1), end, scan.AS_IS)
        last = np.arange(length - 1, len(h), length)
        shift = np.full(1 << _BITS, length - width + 1, np.uint8 if length < 250 else np.int64)
        for back in range(length - width, -1, -1):  # nearer blocks overwrite farther ones
            shift[_block(h, last - back, width) >> np.uint64(64 - _BITS)] = back
        suffix, whole = _block(h, last, width), _whole(h, last, length)
        order = np.lexsort([whole, suffix])
        out.append(
            Patterns(
                length,
                shift,
                suffix[order],
                whole[order],
                [patterns[i] for i in order],
                [sorted(found[patterns[i]]) for i in order],
            )
        )
    return out


def _search(p: Patterns, h: np.ndarray, doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where patterns may end: word positions, and the patterns' indexes."""
    width = min(2, p.length)
    size = np.diff(first)
    # A stretch is a run of places where a pattern may end; documents are cut
    # into stretches so that no cursor has far to go.
    begins, ends = first[:-1] + p.length - 1, first[1:]
    count = np.where(size >= p.length, -(-(ends - begins) // _STRETCH), 0)
    owner = np.repeat(np.arange(len(size)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = begins[owner] + step * _STRETCH
    stop = np.minimum(at + _STRETCH, ends[owner])
    places, which = [], []
    while len(at):
        block = _block(h, at, width)
        jump = p.shift[block >> np.uint64(64 - _BITS)].astype(np.int64)
        here = jump == 0
        if here.any():
            spot, key = at[here], block[here]
            lo, hi = np.searchsorted(p.suffix, key, "left"), np.searchsorted(p.suffix, key, "right")
            full = hi > lo
            spot, lo, hi = spot[full], lo[full], hi[full]
            if len(spot):
                whole = _whole(h, spot, p.length)
                n = hi - lo
                i = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                same = p.whole[i] == np.repeat(whole, n)
                places.append(np.repeat(spot, n)[same])
                which.append(i[same])
        at = at + np.maximum(jump, 1)
        left = at < stop
        at, stop = at[left], stop[left]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *which])


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["last"] + 1:
            out[-1]["last"] = max(b, out[-1]["last"])
        else:
            out.append({"first": a, "last": b})
    return out


def _scan(column: pa.Array, tables: list[Patterns]) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
    """Each document's number of words; and of those with an occurrence, the
    occurrences' first and last words and the items they are from."""
    data, offsets = scan.utf8(column)
    n, found = np.zeros(len(column), np.int64), {}
    for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
        w = scan.words(data, offsets[lo : hi + 1], WORD)
        n[lo:hi] = np.diff(w.first)
        h = scan.span_hashes(data, w.start, w.end, scan.LOWER)
        for p in tables:
            at, which = _search(p, h, w.start, w.first)
            for end, i in zip(at.tolist(), which.tolist()):
                begin = end - p.length + 1
                words = (scan.LOWER[data[w.start[k] : w.end[k]]].tobytes() for k in range(begin, end + 1))
                if all(a == b for a, b in zip(words, p.words[i])):
                    row = int(np.searchsorted(w.first, end, "right")) - 1
                    spans, items = found.setdefault(lo + row, ([], set()))
                    spans.append((begin - int(w.first[row]), end - int(w.first[row])))
                    items.update(p.items[i])
    return n, found


def _item_blocks(items: DataFrame, item_id: str, item_text: str, window: int):
    """The search tables, for at most about MOST_PATTERNS patterns at a time."""
    block, n = [], 0
    for name, text in items.select(F.col(item_id).cast("string"), item_text).toLocalIterator():
        words = item_words(text)
        if name is not None and words:
            block.append((name, words))
            n += max(1, len(words) - window + 1)
            if n >= MOST_PATTERNS:
                yield build(block, window)
                block, n = [], 0
    if block or not n:
        yield build(block, window)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (the runs of words that lie inside
    occurrences, as first and last word from 0) and ``items`` (the ids, as
    text in order, of the items with an occurring window). Both are empty for
    a clean document; a null text has no words.

    Items without words or id are ignored; items with the same id count as
    one. The benchmark is searched for in blocks of bounded size, and
    documents in memory-bounded groups, so either may grow. Input columns
    named like a new one are replaced.
    """
    out = docs
    for i, tables in enumerate(_item_blocks(items, item_id, item_text, window)):
        if i:
            out = staged(out, "decontaminate")
        out = _pass(out, tables, text_col, again=bool(i))
    return out


def _pass(docs: DataFrame, tables: list[Patterns], text_col: str, again: bool) -> DataFrame:
    where = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    old = [docs.columns.index(f.name) for f in FOUND[1:]] if again else []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        n, found = _scan(batch.column(where), shared.value)
        hits, names = [[] for _ in n], [[] for _ in n]
        if old:
            hits, names = (batch.column(i).to_pylist() for i in old)
        for row, (spans, items) in found.items():
            hits[row] = _merge(spans + [(s["first"], s["last"]) for s in hits[row]])
            names[row] = sorted(items | set(names[row]))
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return [pa.array(n), pa.array(hits, pa.list_(span)), pa.array(names, pa.list_(pa.string()))]

    return added(docs, FOUND, compute)
