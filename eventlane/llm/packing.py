"""Pack tokenised documents into sequences of one fixed length.

Concatenate and cut: the documents' tokens form one long stream in the order
in which tasks read the table, and the stream is cut every ``length`` tokens.
No token is dropped and only the last sequence has padding.

The first pass tokenises and stores each document with its place among the
tokens of its task. Totals for each task (one row each) give the tasks' places
in the whole stream by a prefix sum. The second pass adds the two and cuts
each document at multiples of ``length``, all in built-in functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.llm import pieces, scan
from eventlane.llm.tables import staged

_GROUP_BYTES = 2 << 20


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, then ``end_id``, as little-endian unsigned 32-bit
    values in ``ids``; ``n``: their number; ``task`` and ``before``: the task
    that read the document, and the ids it had written before it."""
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {table.schema[0].dataType.simpleString()}, task int, before long, n long, ids binary"

    def run(batches):
        task, before = TaskContext.get().partitionId(), 0
        table = pieces.piece_table(tokenizer)
        for batch in batches:
            data, offsets = scan.utf8(batch.column(1))
            for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
                at, size, first = table.encode(data, offsets[lo : hi + 1])
                # The stream of the group: every piece's ids, and one end id after each document.
                n = scan.sums(size, first) + 1
                ends = np.cumsum(n)
                skip = np.repeat(np.arange(hi - lo), np.diff(first))
                put = np.cumsum(size) - size + skip
                ids = np.full(int(ends[-1]), end_id, "<u4")
                step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
                ids[np.repeat(put, size) + step] = table.ids[np.repeat(at, size) + step]
                cut = np.append(0, ends * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(np.full(hi - lo, task, np.int32)),
                        pa.array(before + ends - n),
                        pa.array(n),
                        pa.BinaryArray.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer(cut), pa.py_buffer(ids)]),
                    ],
                    names=["id", "task", "before", "n", "ids"],
                )
                before += int(ends[-1])

    return table.mapInArrow(run, schema)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece of a document: ``id_col``, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens`` (all its ids,
    with the end id), ``sequence_id``, ``offset`` (of the piece in its
    sequence) and ``ids``.

    A document may span many sequences; a null or empty text is its end id
    alone. Repeated rows are packed as often as they occur; an empty table
    gives no pieces. Other columns of ``docs`` are ignored.
    """
    stored = staged(tokenised(docs, tokenizer, end_id, id_col, text_col), "tokens", compression="zstd")
    totals = stored.groupBy("task").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass, so the window and the broadcast stay small.
    base = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    begin = F.col("base") + F.col("before")
    placed = stored.join(F.broadcast(base), "task").select("id", "n", "ids", begin.alias("begin"))
    cut = placed.withColumn(
        "sequence_id", F.explode(F.expr(f"sequence(begin div {length}, (begin + n - 1) div {length})"))
    )
    start = F.greatest(F.col("sequence_id") * length, "begin") - F.col("begin")
    stop = F.least((F.col("sequence_id") + 1) * length, F.col("begin") + F.col("n")) - F.col("begin")
    cut = cut.select("*", start.alias("start"), (stop - start).alias("length"))
    return cut.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        F.col("n").alias("doc_tokens"),
        "sequence_id",
        (F.col("begin") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (as in
    :func:`pack`, without padding) and ``boundaries``, the offsets at which
    its pieces begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.expr("aggregate(parts, cast('' as binary), (a, x) -> concat(a, x.ids))").alias("ids"),
            F.col("parts.offset").alias("boundaries"),
        )
    )
