"""A quality classifier: gradient-boosted trees over statistics of the text.

Training grows trees on histograms of binned features. Trained trees are
complete binary trees laid out level by level in flat arrays, so a batch of
documents walks down all of them at once in numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.llm import scan
from eventlane.llm.tables import added

_GROUP_BYTES = 1 << 20
_BINS = 64


def _chars(text: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(text.encode())] = True
    return out


# Shares of bytes that are measured, by name.
_SHARES = {
    "upper": _chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _chars("abcdefghijklmnopqrstuvwxyz"),
    "digit": _chars("0123456789"),
    "space": _chars(" \t\r\v\f"),
    "line": _chars("\n"),
    "stop": _chars(".,;:?"),
    "shout": _chars("!"),
    "bar": _chars("|"),
    "symbol": _chars("#*$%&<>@~^=+_{}[]\\/"),
}
FEATURES = [*_SHARES, "words", "word_length", "distinct_words", "top_word", "distinct_lines"]
_NOT_LINE = ~_SHARES["line"]


def _repeats(h: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's items: how many are distinct, and how often the most
    frequent one occurs."""
    rows = len(first) - 1
    bits = np.uint64(64 - max(1, rows.bit_length()))
    key = np.sort(scan.spread(first).astype(np.uint64) << bits | h >> (np.uint64(64) - bits))
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    owner, runs = (key[new] >> bits).astype(np.int64), np.diff(np.append(new, len(key)))
    top = np.zeros(rows, np.int64)
    np.maximum.at(top, owner, runs)
    return np.bincount(owner, minlength=rows), top


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """FEATURES of each row, from its whole text."""
    part, rows = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    size = np.maximum(np.diff(rows), 1)
    columns = [np.diff(np.append(0, np.cumsum(kind[part], dtype=np.int64))[rows]) / size for kind in _SHARES.values()]
    w = scan.words(data, offsets, ~scan.SPACE)
    n = np.diff(w.first)
    distinct, top = _repeats(scan.span_hashes(data, w.start, w.end, scan.LOWER), w.first)
    lines = scan.words(data, offsets, _NOT_LINE)
    n_lines = np.diff(lines.first)
    distinct_lines, _ = _repeats(scan.span_hashes(data, lines.start, lines.end, scan.LOWER), lines.first)
    some, some_lines = np.maximum(n, 1), np.maximum(n_lines, 1)
    columns += [np.log1p(n), scan.sums(w.end - w.start, w.first) / some, distinct / some, top / some, distinct_lines / some_lines]
    return np.stack(columns, 1)


class Trees(NamedTuple):
    """Tree by tree in level order: the feature and threshold of each inner
    node (a larger value goes right), and the value of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, l2: float = 2.0) -> Trees:
    """Fit trees to labels 0 and 1. Without rows the score is 0.5 for any text."""
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner = (1 << depth) - 1
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), prior)
    edges = np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(x.shape[1])], 1)
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(y), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            nodes = 1 << level
            gain = np.zeros((x.shape[1], nodes, _BINS))
            for f in range(x.shape[1]):
                at = node * _BINS + binned[:, f]
                g, h = (np.bincount(at, v, nodes * _BINS).reshape(nodes, _BINS).cumsum(1) for v in (slope, curve))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain[f] = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[:, :, -1] = 0  # nothing is to the right of the last bin
            flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = flat.argmax(1)
            f, b = best // _BINS, best % _BINS
            split = flat[np.arange(nodes), best] > 1e-6
            here = slice(nodes - 1, 2 * nodes - 1)
            feature[t, here] = f
            threshold[t, here] = np.where(split, edges[np.minimum(b, _BINS - 2), f], np.inf)
            node = 2 * node + (split[node] & (binned[np.arange(len(y)), f[node]] > b[node]))
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        leaf[t] = -rate * g / (h + l2)
        total += leaf[t, node]
    return Trees(feature, threshold, leaf, prior)


def predict(model: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of features."""
    trees, inner = model.feature.shape
    base = np.arange(trees) * inner
    feature, threshold = model.feature.ravel(), model.threshold.ravel()
    row, node = np.arange(len(x))[:, None], np.zeros((len(x), trees), np.int64)
    for _ in range(inner.bit_length()):
        at = base + node
        node = 2 * node + 1 + (x[row, feature[at]] > threshold[at])
    total = model.prior + model.leaf.ravel()[np.arange(trees) * (inner + 1) + node - inner].sum(1)
    return 1 / (1 + np.exp(-total))


def _with_features(docs: DataFrame, text_col: str) -> DataFrame:
    where = docs.columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        x = _features_of(batch.column(where))
        return [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))]

    return added(docs, [T.StructField("features", T.ArrayType(T.DoubleType()))], compute)


def _features_of(column: pa.Array) -> np.ndarray:
    data, offsets = scan.utf8(column)
    return np.concatenate([features(data, offsets[lo : hi + 1]) for lo, hi in scan.row_groups(offsets, _GROUP_BYTES)])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> Trees:
    """Train on documents with a label of 0 or 1, at most ``max_rows`` of them,
    chosen by a hash of their ids. Rows without id or label are ignored, and
    of rows that repeat an id one is taken."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)  # bounds what is broadcast
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    found = _with_features(rows.select("id", "label", "text"), "text").select("id", "label", "features").toArrow()
    found = found.sort_by("id")  # the same trees however the rows arrive
    x = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return train(x, found["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: Trees, text_col: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, in column ``name``, that the text is
    good. Null and empty texts have the features of no words at all; an input
    column called ``name`` is replaced."""
    where = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(predict(shared.value, _features_of(batch.column(where))))]

    return added(docs, [T.StructField(name, T.DoubleType())], compute)
