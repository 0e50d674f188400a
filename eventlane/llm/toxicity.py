"""A toxicity classifier that doesn't learn to distrust groups of people.

Toxic sentences often name a group, so a plain classifier takes the name itself
for a sign of toxicity. Here every labelled text that names one is also seen
with another group of the same kind in its place, and training penalises any
change of the score between the two.

The classifier is a logistic regression on words and on beginnings of words,
each by its share of the text. Those that tell toxic texts from others best are
chosen by counting; the rest of a text plays no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.llm import scan
from eventlane.llm.tables import added, staged

# Names of groups of people, by kind; those of one kind can stand for each other.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("chrétiens", "musulmans", "juifs", "athées"),
    ("femmes", "hommes"),
    ("christen", "muslime", "juden", "atheisten"),
    ("frauen", "männer"),
    ("cristianos", "musulmanes", "judíos", "ateos"),
    ("mujeres", "hombres"),
)

_GROUP_BYTES = 1 << 20
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
#: Lengths in bytes of the beginnings of words that count beside whole words.
_BEGINNINGS = (4, 5, 6, 7, 8)
_FULL = 0.01  # the share of a text at which a sign counts in full


class Signs(NamedTuple):
    """A logistic regression: its signs by hash, in order."""

    sign: np.ndarray
    weight: np.ndarray
    bias: float


def _signs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every word and beginning of a word; and each row's words."""
    w = scan.words(data, offsets, _LETTER)
    owner, size = scan.spread(w.first), w.end - w.start
    rows, found = [owner], [scan.span_hashes(data, w.start, w.end, scan.LOWER)]
    for length in _BEGINNINGS:
        long = size > length
        rows.append(owner[long])
        h = scan.span_hashes(data, w.start[long], w.start[long] + length, scan.LOWER)
        found.append(scan.mix(h + np.uint64(length)))
    return np.concatenate(rows), np.concatenate(found), np.diff(w.first)


def _shares(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of each known sign in a text: its share of the
    words, from 0 to 1 at :data:`_FULL` and above."""
    data, offsets = scan.utf8(column)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for lo, hi in scan.row_groups(offsets, _GROUP_BYTES) if len(known) else ():
        row, h, words = _signs(data, offsets[lo : hi + 1])
        at = np.minimum(np.searchsorted(known, h), len(known) - 1)
        found = known[at] == h
        pair, n = np.unique(row[found] * len(known) + at[found], return_counts=True)
        row, at = pair // len(known), pair % len(known)
        out.append((row + lo, at, np.minimum(1, n / (words[row] * _FULL))))
    return tuple(map(np.concatenate, zip(*out)))


def swapper(groups: Sequence[Sequence[str]]):
    """A function that puts the next group of its kind in place of each group
    that a text names."""
    other = {a: b for names in groups for a, b in zip(names, [*names[1:], names[0]])}
    named = re.compile(rf"\b({'|'.join(map(re.escape, other))})\b" if other else r"(?!)", re.IGNORECASE)
    return lambda text: named.sub(lambda m: other.get(m[0].lower(), m[0]), text)


def _best_signs(sample: DataFrame, most: int) -> np.ndarray:
    """The signs whose presence differs most between toxic and other texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            data, offsets = scan.utf8(batch.column(1))
            for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
                row, h, _ = _signs(data, offsets[lo : hi + 1])
                sign, which = np.unique(h, return_inverse=True)
                pair = np.unique(row * len(sign) + which) if len(sign) else row
                toxic = np.bincount(pair % max(1, len(sign)), label[lo:hi][pair // max(1, len(sign))], len(sign))
                n = np.bincount(pair % max(1, len(sign)), minlength=len(sign))
                columns = [pa.array(sign.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["sign", "toxic", "n"])

    rows, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, rows):
        return np.zeros(0, np.uint64)
    counts = sample.select("label", "text").mapInArrow(count, "sign long, toxic long, n long")
    counts = counts.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("n") > 2)
    expected = F.col("n") * (toxic / rows)
    surprise = (F.col("toxic") - expected) ** 2 / (expected * (1 - F.col("n") / (rows + 1)))
    return counts.orderBy(surprise.desc(), "sign").limit(most).select("sign").toArrow()["sign"].to_numpy().view(np.uint64)


def train(rows: np.ndarray, at: np.ndarray, value: np.ndarray, label: np.ndarray, signs: int, swapped, fairness: float, steps: int = 400):
    """Weights and bias from the values of signs in labelled rows. ``swapped``:
    pairs of rows that must score alike; the square of their difference, times
    ``fairness``, is added to the loss."""
    weight, bias = np.zeros(signs), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    seen, seen_bias, size = np.full(signs, 1e-8), 1e-8, len(label) + len(swapped)
    one, two = np.arange(len(label), size), swapped
    for _ in range(steps):
        z = np.bincount(rows, value * weight[at], size)
        slope = np.zeros(size)
        slope[: len(label)] = 1 / (1 + np.exp(-z[: len(label)] - bias)) - label
        apart = 2 * fairness * (z[one] - z[two])
        down_bias = slope.sum()
        slope[one] += apart
        np.add.at(slope, two, -apart)
        down = np.bincount(at, value * slope[rows], signs) + 0.03 * weight
        seen, seen_bias = seen + down**2, seen_bias + down_bias**2
        weight, bias = weight - 0.3 * down / np.sqrt(seen), bias - 0.3 * down_bias / np.sqrt(seen_bias)
    return weight, bias


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    groups: Sequence[Sequence[str]] = GROUPS,
    fairness: float = 10.0,
    max_rows: int = 20_000,
    max_signs: int = 512,
) -> Signs:
    """Train on documents with a label of 0 or 1, at most ``max_rows`` of them,
    chosen by a hash of their ids. Rows without id or label are ignored, and of
    labels that repeat an id the greatest counts. With labels of one kind
    alone, or none, every text gets the same score."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)  # bounds what is broadcast
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = staged(rows.join(F.broadcast(chosen), "id").select("id", "label", "text"), "labelled-texts")
    names = scan.utf8(pa.array([" ".join(x for names in groups for x in names)], pa.large_string()))
    sign = np.unique(np.concatenate([_best_signs(sample, max_signs), _signs(*names)[1]]))
    swap = swapper(groups)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            other = [swap(t) for t in texts]
            for text, of in ((batch.column(2), "text"), (pa.array([o if o != t else None for o, t in zip(other, texts)], pa.large_string()), "swapped")):
                row, at, value = _shares(text, sign)
                cut = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
                keep = text.is_valid()
                columns = [
                    batch.column(0), batch.column(1), pa.array([of] * len(texts)),
                    pa.ListArray.from_arrays(cut, pa.array(at)), pa.ListArray.from_arrays(cut, pa.array(value)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "of", "at", "value"]).filter(keep)

    kind = sample.schema["id"].dataType.simpleString()
    found = sample.mapInArrow(values, f"id {kind}, label double, of string, at array<long>, value array<double>").toArrow()
    # Texts first; and the same model however the rows arrive.
    found = found.sort_by([("of", "descending"), ("id", "ascending")]).combine_chunks()
    at, value = (np.concatenate([np.zeros(0, t), *(c.flatten().to_numpy() for c in found[n].chunks)]) for n, t in (("at", np.int64), ("value", float)))
    rows = np.repeat(np.arange(len(found)), found["at"].combine_chunks().value_lengths().to_numpy() if len(found) else [])
    n = found["of"].to_pylist().count("text")
    first = {x: i for i, x in enumerate(found["id"].to_pylist()[:n])}
    swapped = np.array([first[x] for x in found["id"].to_pylist()[n:]], np.int64)
    weight, bias = train(rows, at, value, found["label"].to_numpy()[:n], len(sign), swapped, fairness)
    return Signs(sign, weight, bias)


def score(docs: DataFrame, model: Signs, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, in column ``name``, that the text is toxic.
    Whole texts count; null and empty ones score like any text without signs. An
    input column called ``name`` is replaced."""
    where = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sign, weight, bias = shared.value
        row, at, value = _shares(batch.column(where), sign)
        z = np.bincount(row, value * weight[at], batch.num_rows) + bias
        return [pa.array(1 / (1 + np.exp(-z)))]

    return added(docs, [T.StructField(name, T.DoubleType())], compute)
