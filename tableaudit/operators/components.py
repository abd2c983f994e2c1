"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.sources import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the smallest node reachable.

    Alternating star contractions: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows, until only stars remain.
    The number of rounds grows with the logarithm of the longest path.  Nothing
    is collected; a hub costs one row per edge.  Loops and repeated edges are
    harmless, an edge with a NULL end is ignored, and no edges give no rows.
    """
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        up = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").where("root > least").select("root", "least").union(least)
        stars = materialize(down.toDF("node", "root").distinct(), "links")
    return stars.union(stars.select("root", "root").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node") % 1000003)).first())
