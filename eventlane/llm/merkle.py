"""A manifest of a dataset as a tree of digests, with a proof for every row.

Rows are leaves, in order within their group. Each run of three digests has a
digest of its own, level by level, up to the group's; the groups' digests form
one more tree, whose top stands for the whole dataset. The trees are stored by
content: a record maps a digest to the digests below it, several levels at a
time. A proof is collected on the way down: a request starts at the top with
the row's place written in base three, whose digits say which child to follow,
and takes along the digests it passes by. Turned round, they lead from the row
back to the top.

Everything is built-in functions. No task holds more than one record, so a
group with a third of all rows is as good as any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.tables import staged
from eventlane.operators.indexing import with_index

#: Levels in one record, and the digests at its lowest.
_LEVELS = 6
_WIDTH = 3**_LEVELS


class Manifest(NamedTuple):
    #: group, rank, id, leaf and the columns kept, one row for each row of the dataset
    leaves: DataFrame
    #: from the lowest records up: digest, levels
    records: list[DataFrame]
    #: group, rank 0, digest of the group, by which the upper tree has it
    groups: DataFrame
    group_records: list[DataFrame]


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row's values. Each is written with its length in bytes
    before it, so no two rows are written alike; ``-`` is a null."""
    text = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)))


def _above(level: Column) -> Column:
    """The digests of each run of three."""
    starts = F.sequence(F.lit(1), F.size(level), F.lit(3))
    return F.transform(starts, lambda i: digest(F.array_join(F.slice(level, i, 3), "")))


def _powers(n: int) -> Column:
    return F.array(*(F.lit(3**i).cast("long") for i in range(n)))


def _depth(n: Column) -> Column:
    """Levels above ``n`` digests until one is left."""
    return F.size(F.filter(_powers(40), lambda p: p < n))


def _records(nodes: DataFrame) -> list[DataFrame]:
    """Records of the trees over ``nodes`` (group, rank, digest, n: the number
    in the group), from the lowest up. Each has group, rank, digest, and the
    levels of digests below it, itself last."""
    most = nodes.agg(F.max("n")).first()[0] or 1
    out, done = [], 0
    while not out or most > _WIDTH ** len(out):
        ordered = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        blocks = nodes.groupBy("group", F.expr(f"rank div {_WIDTH}").alias("rank")).agg(F.any_value("n").alias("n"), ordered.alias("level0"))
        for i in range(_LEVELS):
            upper = F.when(_depth(F.col("n")) > done + i, _above(F.col(f"level{i}")))
            blocks = blocks.withColumn(f"level{i + 1}", upper)
        levels = F.filter(F.array(*(f"level{i}" for i in range(_LEVELS + 1))), F.isnotnull)
        blocks = blocks.select("group", "rank", "n", levels.alias("levels"))
        nodes = staged(blocks.withColumn("digest", F.element_at("levels", -1)[0]), "digest-records")
        out.append(nodes)
        done += _LEVELS
    return out


def build(docs: DataFrame, columns: Sequence[str], id_col: str, group_col: str, keep: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``docs``. A leaf is made from ``columns``; leaves are in
    order of ``id_col`` within groups of equal ``group_col``, groups in order of
    its bytes, nulls first. Rows that repeat an id are ordered by their digests.
    ``keep``: further columns to store with each leaf, by names of their own."""
    keep = keep or {}
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("source"), leaf_digest([F.col(c) for c in columns]).alias("leaf"), *(v.alias(k) for k, v in keep.items())
    )
    placed = with_index(staged(rows, "leaves"), ["source", "id", "leaf"])
    groups = with_index(placed.groupBy("source").agg(F.min("index").alias("begin"), F.count(F.lit(1)).alias("n")), ["source"], "group")
    groups = staged(groups, "leaf-groups")
    joined = placed.join(groups.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    leaves = staged(joined.select("group", (F.col("index") - F.col("begin")).alias("rank"), "n", "id", "leaf", *keep), "ranked-leaves")
    records = _records(leaves.select("group", "rank", F.col("leaf").alias("digest"), "n"))
    tops = records[-1].select(F.lit(0).cast("long").alias("group"), F.col("group").alias("rank"), "digest", F.lit(groups.count()).alias("n"))
    return Manifest(leaves.drop("n"), records, tops, _records(tops))


def _passed_by(levels: Column, place: Column) -> Column:
    """The digests beside the way from the lowest level's ``place`` up to the
    record's own digest: those to the left and to the right, joined up."""

    def step(level: Column, i: Column) -> Column:
        at = F.floor(place / F.get(_powers(_LEVELS), i))
        digit = (at % 3).cast("int")
        left = F.slice(level, (at - digit + 1).cast("int"), digit)
        right = F.slice(level, (at + 2).cast("int"), 2 - digit)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _descend(asked: DataFrame, tops: DataFrame, records: list[DataFrame]) -> DataFrame:
    """``asked`` (group, rank, node: a struct) with the columns of ``tops``
    (group, digest, path and others) and the whole path to each of them."""
    by_digest = [r.select("digest", "levels").dropDuplicates(["digest"]) for r in records]
    block = F.expr(f"rank div {_WIDTH}")
    requests = staged(asked.groupBy("group", block.alias("block")).agg(F.collect_list(F.struct((F.col("rank") % _WIDTH).alias("place"), "node")).alias("asked")), "requests")
    way = requests.select("group", "block").join(tops, "group")
    for i in range(len(records) - 1, 0, -1):
        place = F.expr(f"block div {_WIDTH ** (i - 1)}L % {_WIDTH}")
        path = F.concat(_passed_by(F.col("levels"), place), F.col("path"))
        below = F.get(F.get("levels", F.lit(0)), place.cast("int"))
        way = staged(way.join(by_digest[i], "digest").withColumns({"path": path, "digest": below}).drop("levels"), "descent")
    found = requests.join(way, ["group", "block"]).join(by_digest[0], "digest").withColumn("_one", F.explode("asked"))
    path = F.concat(_passed_by(F.col("levels"), F.col("_one.place")), F.col("path"))
    return found.select("_one.node", path.alias("path"), *(c for c in tops.columns if c not in ("group", "digest", "path")))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """For each of ``leaves`` (by default all of the manifest's): its columns,
    ``subroot`` (its group's digest), ``root`` and ``path``, the digests to the
    ``left`` and ``right`` of the way from the leaf to the root."""
    leaves = manifest.leaves if leaves is None else leaves
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    top = manifest.group_records[-1].select("group", "digest", F.col("digest").alias("root"), nothing.alias("path"))
    groups = manifest.groups.select("group", "rank", F.struct("rank", "digest").alias("node"))
    tops = _descend(groups, top, manifest.group_records)
    tops = staged(tops.select(F.col("node.rank").alias("group"), "node.digest", F.col("node.digest").alias("subroot"), "root", "path"), "group-paths")
    asked = leaves.select("group", "rank", F.struct(*(c for c in leaves.columns if c not in ("group", "rank"))).alias("node"))
    return _descend(asked, tops, manifest.records).select("node.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda h, s: digest(F.concat(s["left"], h, s["right"])))


def proof_digest(path: Column) -> Column:
    """One digest for a whole path."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))
