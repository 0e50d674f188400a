"""Dense row numbering over a whole table without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the table is range-partitioned on the ordering columns (a parallel
sort), each row gets ``monotonically_increasing_id()`` (partition index in the
upper bits, position within the partition in the lower 33 bits), the result
is checkpointed so that the numbering is fixed even if executors are lost,
and each partition's start is added from a table of per-partition counts,
which has one row per partition and is therefore safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane import storage


def with_index(df: DataFrame, order_by: Sequence[str], name: str = "index", start: int = 0) -> DataFrame:
    """``df`` with a column ``name`` numbering rows ``start, start+1, ...`` in
    ``order_by`` order (ties in an order fixed at the checkpoint)."""
    spark = df.sparkSession
    storage.scratch_root(spark)
    cols = [F.col(c) for c in order_by]
    ranged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (
        ranged.join(F.broadcast(starts), "_pid")
        .withColumn(name, F.col("_base") + F.col("_pos") + F.lit(start))
        .drop("_mid", "_pid", "_pos", "_base")
    )
