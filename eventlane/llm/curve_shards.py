"""Shards along a Hilbert curve through several metadata columns.

Each column is reduced to a few levels of equal row counts; the levels are a
cell of a grid, and the Hilbert curve visits cells so that neighbours on it
are near each other in every column. Documents in curve order are cut into
runs of equal length. A shard so covers a small range of every column at once,
and the minimum and maximum that Parquet keeps let a filter on any of them
skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.operators.indexing import with_index


def hilbert_steps(dims: int) -> list[int]:
    """The curve's rule as a table: for orientation ``s`` and the half taken in
    each dimension (bits ``q``), entry ``s << dims | q`` is the next
    orientation, shifted left by ``dims``, with the place of that part on the
    curve. An orientation is an entry corner and an axis."""
    full, mask = 1 << dims, (1 << dims) - 1
    turn = lambda x, k: (x >> k % dims | x << (dims - k % dims)) & mask
    gray = lambda x: x ^ x >> 1
    place = {gray(w): w for w in range(full)}
    low_ones = lambda w: (~w & (w + 1)).bit_length() - 1
    table = []
    for state in range(full * dims):
        corner, axis = divmod(state, dims)
        for q in range(full):
            w = place[turn(q ^ corner, axis + 1)]
            enter = gray((w - 1) // 2 * 2) if w else 0
            along = 0 if not w else low_ones(w if w % 2 else w - 1) % dims
            corner_next = corner ^ turn(enter, dims - (axis + 1) % dims)
            table.append((corner_next * dims + (axis + along + 1) % dims) << dims | w)
    return table


def hilbert_index(levels: Sequence[Column], bits: int) -> Column:
    """The place on the curve of a cell with levels from 0 to 2**bits - 1."""
    dims = len(levels)
    table = F.array(*(F.lit(x) for x in hilbert_steps(dims)))

    def step(a: Column, bit: Column) -> Column:
        half = F.lit(0)
        for d, level in enumerate(levels):
            half = half + F.call_function("shiftright", level, bit).bitwiseAND(F.lit(1)) * (1 << d)
        entry = F.get(table, a["state"] * (1 << dims) + half)
        state, place = F.shiftright(entry, dims), entry.bitwiseAND(F.lit((1 << dims) - 1))
        return F.struct(state.alias("state"), (a["index"] * (1 << dims) + place).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.array(*(F.lit(b) for b in reversed(range(bits)))), start, step, lambda a: a["index"])


def cut_points(df: DataFrame, order_by: Sequence[str], parts: int) -> list:
    """The first rows of all but the first of ``parts`` runs of ``df`` in order
    whose lengths differ by at most one: at most ``parts - 1`` rows."""
    total = df.count()
    run = lambda i: F.expr(f"({i}) * {parts} div {max(total, 1)}")
    first = (F.col("index") > 0) & (run("index") != run("index - 1"))
    rows = with_index(df.select(*order_by), order_by).where(first).orderBy("index").collect()
    return [tuple(r[c] for c in order_by) for r in rows]


def _passed(cuts: list, kinds: Sequence[str], key: Column) -> Column:
    """How many of the cut points are not above ``key``."""
    if not cuts:
        return F.lit(0)
    point = lambda cut: F.struct(*(F.lit(v).cast(k).alias(f"k{i}") for i, (v, k) in enumerate(zip(cut, kinds))))
    return F.size(F.filter(F.array(*map(point, cuts)), lambda c: c <= key))


def _key(columns: Sequence[Column]) -> Column:
    return F.struct(*(c.alias(f"k{i}") for i, c in enumerate(columns)))


def write_shards(
    docs: DataFrame, folder: str, dims: Sequence[str], shards: int, id_col: str = "doc_id", bits: int = 4
) -> DataFrame:
    """Write ``docs`` with all columns into ``folder``, one subfolder for each
    shard from 0, and return the table read back with ``shard`` and ``slot``,
    the document's place in its shard from 0.

    Shards differ by at most one row, as long as ids don't repeat; rows with
    equal ids stay together. Nulls come before all values. Of an empty table
    nothing is written. Columns called ``shard`` or ``slot`` are replaced.
    """
    spark, kinds = docs.sparkSession, dict(docs.dtypes)
    docs = docs.drop("shard", "slot")
    levels = []
    for name in dims:
        # Ordered by id too, so that a value with very many rows is split over tasks.
        cuts = cut_points(docs.select(name, id_col), [name, id_col], 1 << bits)
        levels.append(_passed([c[:1] for c in cuts], [kinds[name]], _key([F.col(name)])))
    placed = docs.withColumns({f"_level{i}": x for i, x in enumerate(levels)})
    placed = placed.withColumn("_curve", hilbert_index([F.col(f"_level{i}") for i in range(len(dims))], bits))
    placed = placed.drop(*(f"_level{i}" for i in range(len(dims))))
    cuts = cut_points(placed.select("_curve", id_col), ["_curve", id_col], shards)
    shard = _passed(cuts, ["bigint", kinds[id_col]], _key([F.col("_curve"), F.col(id_col)]))
    order = ["shard", "_curve", id_col]
    (
        placed.withColumn("shard", shard)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .write.partitionBy("shard")
        .parquet(folder)
    )
    schema = placed.withColumn("_place", F.lit(0).cast("long")).withColumn("shard", F.lit(0)).schema
    return read_shards(spark.read.schema(schema).parquet(folder))


def read_shards(stored: DataFrame) -> DataFrame:
    """The documents of a folder of shards with their slots. A shard is the
    work of one or a few tasks, each of which numbered its rows in order; the
    table of those runs is small enough to broadcast."""
    task = F.shiftright("_place", 33)
    runs = stored.groupBy("shard", task.alias("_task")).agg(F.min("_place").alias("_low"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_low")).alias("_shift"))
    rows = stored.withColumn("_task", task).join(F.broadcast(runs), ["shard", "_task"])
    return rows.withColumn("slot", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift", "_curve")
