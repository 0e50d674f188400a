"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.tables import staged


def connected(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between whole numbers, each linked ``node`` and the
    least node of its component, ``root``.

    Alternating star contraction: every node passes its least neighbour on to
    its greater and then to its lesser neighbours, until each component is one
    star. The rounds grow with the logarithm of a component's size. Each
    round's links and minima are written out, so a node with very many links
    meets them in a join that Spark can split, and a lost executor costs at
    most one round.
    """
    edges = staged(_ordered(links), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved, _ = _to_least(both, F.col("b") > F.col("a"))
        edges = staged(_ordered(moved), "links")
        moved, own = _to_least(edges, F.lit(True))
        edges = staged(_ordered(moved.union(own)), "links")
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return staged(nodes.union(roots.select(F.col("b"), F.col("b"))), "roots")


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the greater node to the lesser."""
    a, b = F.greatest("a", "b"), F.least("a", "b")
    return links.where(F.col("a") != F.col("b")).select(a.alias("a"), b.alias("b")).distinct()


def _to_least(links: DataFrame, passed_on: Column) -> tuple[DataFrame, DataFrame]:
    """Links from those neighbours ``b`` of each node ``a`` that are
    ``passed_on`` to the least of the node and its neighbours; and links from
    the nodes themselves."""
    least = staged(links.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
    moved = links.where(passed_on).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved, least.select("a", F.col("m").alias("b"))
