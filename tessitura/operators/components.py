"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one type, in any order and with repeats. Returns ``node``
    and ``root``, one row per node that has a smaller one to reach; no links give no rows.

    Every turn hangs the larger neighbours of a node on its smallest neighbour, then does the same
    with the smaller ones, until all nodes of a component hang on its smallest node. That takes few
    turns even for long chains, and only minima are gathered per node, never its neighbours.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    state = _digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        outer = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = (outer.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), "low")
                 .select("a", F.col("low").alias("b")).where("a <> b").distinct())
        edges = saved(inner, "links")
        state, before = _digest(edges), state
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
