"""Ranked search turned round: documents stream past an index of the queries.

There are few query items and very many documents, so the index is built over
the items' terms and sent to every task. A first pass reduces each document to
its counts of indexed terms, which are stored; from them come the document
frequencies. A second pass streams the counts through the index and keeps, for
each item, the best documents met so far. The tasks' lists are then merged.

All scores are whole numbers, so they don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.llm import scan
from eventlane.llm.decontaminate import WORD
from eventlane.llm.tables import staged

_GROUP_BYTES = 1 << 20
#: Text of the items in one index at most; more are searched for in further passes.
BLOCK_BYTES = 8 << 20
#: Scores held by a task at once.
_SCORES = 1 << 19
_LAST_ID = np.iinfo(np.int64).max


class Index(NamedTuple):
    """Terms by hash, and for each the items that hold it and how often."""

    term: np.ndarray
    #: where each term's items begin in ``item`` and ``times``
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term, and the index of each row's first one."""
    w = scan.words(data, offsets, WORD)
    return scan.span_hashes(data, w.start, w.end, scan.LOWER), w.first


def build(texts: list[str]) -> Index:
    h, first = _terms(*scan.utf8(pa.array(texts, pa.large_string())))
    term, which = np.unique(h, return_inverse=True)
    pair, times = np.unique(which * len(texts) + scan.spread(first), return_counts=True)
    return Index(term, np.searchsorted(pair, np.arange(len(term) + 1) * len(texts)), pair % len(texts), times)


def _term_counts(docs: DataFrame, index: Index) -> DataFrame:
    """Of each document its number of terms, and its counts of indexed ones."""
    shared = docs.sparkSession.sparkContext.broadcast(index.term)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = scan.utf8(batch.column(1))
            for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
                h, first = _terms(data, offsets[lo : hi + 1])
                at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                found = known[at] == h
                pair, times = np.unique(scan.spread(first)[found] * len(known) + at[found], return_counts=True)
                cut = pa.array(np.searchsorted(pair, np.arange(hi - lo + 1) * len(known)).astype(np.int32))
                terms, times = pa.array((pair % len(known)).astype(np.int32)), pa.array(times.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(cut, terms),
                        pa.ListArray.from_arrays(cut, times),
                    ],
                    names=["id", "n", "terms", "times"],
                )

    return docs.mapInArrow(run, "id long, n long, terms array<int>, times array<int>")


def _expand(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the runs ``which``, and for each the run's index there."""
    size = np.diff(first)[which]
    owner = np.repeat(np.arange(len(which)), size)
    return first[which][owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner], owner


class _Best:
    """The ``k`` best documents of each item so far, and what it takes to join them."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.rows = [np.zeros(0, np.int64)] * 3
        self.score = np.zeros(items, np.int64)
        self.id = np.full(items, np.iinfo(np.int64).min)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        better = (score > self.score[item]) | ((score == self.score[item]) & (doc < self.id[item]))
        item, score, doc = (np.concatenate([old, new[better]]) for old, new in zip(self.rows, (item, score, doc)))
        order = np.lexsort([doc, -score, item])
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.rows = [item[order], score[order], doc[order]]
        last = order[rank == self.k - 1]
        self.score[item[last]], self.id[item[last]] = score[last], doc[last]


def _best(counts: DataFrame, index: Index, weight: np.ndarray, n_docs: int, n_terms: int, items: int, k: int) -> DataFrame:
    """Each task's best documents for each item."""
    shared = counts.sparkSession.sparkContext.broadcast((index, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, first, item, repeats), weight = shared.value
        postings, best = np.diff(first), _Best(items, k)
        for batch in batches:
            doc = batch.column(0).fill_null(_LAST_ID).to_numpy()
            length = 75 + 25 * batch.column(1).to_numpy() * n_docs // n_terms
            begin = batch.column(2).offsets.to_numpy().astype(np.int64)
            term = batch.column(2).flatten().to_numpy()
            times = batch.column(3).flatten().to_numpy().astype(np.int64)
            begin -= begin[0]
            for lo, hi in scan.row_groups(np.append(0, np.cumsum(postings[term]))[begin], _SCORES):
                part = slice(begin[lo], begin[hi])
                row = np.repeat(np.arange(lo, hi), np.diff(begin[lo : hi + 1]))
                gain = weight[term[part]] * (10**9 * times[part] // (1000 * times[part] + 12 * length[row]))
                at, owner = _expand(first, term[part])
                key = row[owner] * items + item[at]
                order = np.argsort(key, kind="stable")
                key, gain = key[order], (gain[owner] * repeats[at])[order]
                new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
                if len(new):
                    best.add(key[new] % items, np.add.reduceat(gain, new), doc[key[new] // items])
        item, score, doc = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(score), pa.array(doc, mask=doc == _LAST_ID)], names=["item", "score", "id"]
        )

    return counts.mapInArrow(run, "item long, score long, id long")


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple]]:
    """Ids and texts of the items, at most about BLOCK_BYTES at a time."""
    block, size = [], 0
    texts = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    whole = texts.distinct().groupBy("id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
    for row in whole.toLocalIterator():
        block.append(tuple(row))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from
    1, ``id_col`` (a whole number) and ``score``, above 0.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; ASCII
    letters are compared in lower case. A term counts for more the fewer
    documents hold it, and more often in a document up to a limit that a short
    document reaches sooner. Equal scores rank by id, nulls last. Repeated rows
    of ``docs`` are documents of their own; the distinct texts of an item id are
    one item. Null texts have no terms, and an item that matches nothing has no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = items.select(F.col(item_id).alias("item_id")).schema["item_id"]
    out = spark.createDataFrame([], f"item_id {kind.dataType.simpleString()}, rank int, {id_col} long, score long")
    for block in _blocks(items, item_id, item_text):
        index = build([text for _, text in block])
        if not len(index.term):
            continue
        counts = staged(_term_counts(rows, index), "term-counts", compression="zstd")
        n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            return out
        held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row for each indexed term
        df = np.zeros(len(index.term), np.int64)
        df[held["term"].to_numpy()] = held["count"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        found = staged(_best(counts, index, weight, n_docs, n_terms, len(block), k), "best-documents")
        order = [F.desc("score"), F.asc_nulls_last("id")]
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"item long, item_id {kind.dataType.simpleString()}")
        out = out.union(ranked.join(names, "item").select("item_id", "rank", F.col("id").alias(id_col), "score"))
    return out
