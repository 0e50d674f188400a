"""Language identification by mixture inference.

Each language is a distribution over byte trigrams around letters. A document
is taken as a mixture: its text falls into short stretches, each written in
one language, and expectation-maximisation finds the share of each language.
Of the nested sets of its likeliest languages the one with the best penalised
likelihood is kept, so a stray foreign phrase adds no language.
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

UNKNOWN = "und"
_GROUP_BYTES = 1 << 20
_GRAMS = 1 << 16
_STRETCH = 32
_ROUNDS = 10

# Letters in lower case, bytes of other scripts as they are, all else a blank.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)

COLUMNS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("lang_fit", T.DoubleType()),
]


class LanguageModel(NamedTuple):
    names: list[str]
    #: log-probability of each trigram bucket, by language
    log_p: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and each row's first one."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    c = _LETTER[data[lo:hi]].astype(np.uint32)
    before, after = np.full(len(c), 32, np.uint32), np.full(len(c), 32, np.uint32)
    before[1:], after[:-1] = c[:-1], c[1:]
    rows = offsets - lo
    before[rows[:-1][rows[:-1] < len(c)]] = 32
    after[rows[1:][rows[1:] > 0] - 1] = 32
    letter = c != 32
    gram = ((before << 16 | c << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)
    return gram[letter], np.append(0, np.cumsum(letter))[rows]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Trigram counts of every row with a language and a text. What reaches
    the driver is at most 65,536 counts for each language."""
    table = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    table = table.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            data, offsets = scan.utf8(batch.column(1))
            for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
                gram, first = grams(data, offsets[lo : hi + 1])
                names, which = np.unique(np.array(langs[lo:hi], object).astype(str), return_inverse=True)
                n = np.bincount(np.repeat(which, np.diff(first)) * _GRAMS + gram, minlength=len(names) * _GRAMS)
                for name, part in zip(names.tolist(), n.reshape(-1, _GRAMS)):
                    total[name] = total.get(name, 0) + part
        for name, n in total.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen])],
                names=["lang", "gram", "n"],
            )

    counts = table.mapInArrow(count, "lang string, gram int, n long")
    found = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    n = np.full((len(names), _GRAMS), 0.5)
    which = np.searchsorted(np.array(names, str), np.array(found["lang"].to_pylist(), str)) if names else []
    n[which, found["gram"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(names, np.log(n / n.sum(1, keepdims=True)).astype(np.float32))


def mixture(like: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Language shares of each document, from the log-likelihood of its
    stretches in each language. ``penalty``: log-likelihood that a further
    language must gain, times the log of the number of stretches."""
    n, owner = np.diff(first), scan.spread(first)
    ratio = np.exp(np.maximum(like - like.max(1, keepdims=True), -60.0))

    def expect(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(_ROUNDS if len(share) and (share > 0).sum(1).max() > 1 else 0):
            part = ratio * share[owner]
            share = scan.sums(part / part.sum(1, keepdims=True), first) / np.maximum(n, 1)[:, None]
        return share, scan.sums(np.log(np.maximum((ratio * share[owner]).sum(1), 1e-300)), first)

    languages = like.shape[1]
    best, fit_best = expect(np.full((len(n), languages), 1 / languages))
    rank = np.argsort(np.argsort(-best, axis=1, kind="stable"), axis=1)
    fit_best = fit_best - penalty * languages * np.log1p(n)
    for size in range(1, languages):
        share, fit_now = expect((rank < size) / size)
        fit_now = fit_now - penalty * size * np.log1p(n)
        better = fit_now >= fit_best
        best[better], fit_best[better] = share[better], fit_now[better]
    return best


def _no_letter(data: np.ndarray, offsets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows without any letter. Bytes beyond ASCII may be mere symbols, so a
    row with no ASCII letter is looked at by character."""
    n = np.diff(first)
    ascii_letter = _LETTER[data[offsets[0] : offsets[-1]]]
    plain = np.append(0, np.cumsum((ascii_letter != 32) & (ascii_letter < 128)))[offsets - offsets[0]]
    none = n == 0
    for i in np.flatnonzero((np.diff(plain) == 0) & ~none):
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
        none[i] = not any(map(str.isalpha, text))
    return none


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 2.0) -> DataFrame:
    """``docs`` with ``lang_pred`` (the language with the largest share),
    ``score`` (that share) and ``lang_shares`` (the shares of all languages in
    the selected set) and ``lang_fit``: by how much a trigram is on average
    likelier in the learned languages than if all trigrams were as frequent,
    as a logarithm. It is below 0 for a text in none of them, such as one in
    another script or of random letters, and doesn't fall if languages are mixed.

    A null text, one without a letter, and every text if no language was
    learned give ``und``, 0, no shares and a null fit. Whole texts count, in
    memory-bounded groups; input columns named like a new one are replaced."""
    where = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, log_p = shared.value
        data, offsets = scan.utf8(batch.column(where))
        shares = np.zeros((batch.num_rows, max(1, len(names))))
        fit = np.zeros(batch.num_rows)
        for lo, hi in scan.row_groups(offsets, _GROUP_BYTES) if names else ():
            rows = offsets[lo : hi + 1]
            gram, first = grams(data, rows)
            count = -(-np.diff(first) // _STRETCH)
            units = np.append(0, np.cumsum(count))
            if not units[-1]:
                continue
            starts = np.repeat(first[:-1] - units[:-1] * _STRETCH, count) + np.arange(units[-1]) * _STRETCH
            like = np.stack([np.add.reduceat(p[gram], starts) for p in log_p], 1).astype(np.float64)
            found = mixture(like, units, penalty)
            found[_no_letter(data, rows, first)] = 0
            shares[lo:hi] = found
            fit[lo:hi] = scan.sums(like.max(1), units) / np.maximum(np.diff(first), 1) + np.log(_GRAMS)
        top = shares.argmax(1)
        score = shares[np.arange(len(top)), top]
        named = np.array([*names, UNKNOWN], object)[np.where(score > 0, top, len(names))]
        row, lang = np.nonzero(shares > 0)
        at = np.append(0, np.cumsum((shares > 0).sum(1))).astype(np.int32)
        keys = pa.array(np.array([*names, UNKNOWN], object)[lang], pa.string())
        return [
            pa.array(named, pa.string()),
            pa.array(np.clip(score, 0, 1)),
            pa.MapArray.from_arrays(pa.array(at), keys, pa.array(shares[row, lang])),
            pa.array(fit, mask=score <= 0),
        ]

    return added(docs, COLUMNS, compute)
