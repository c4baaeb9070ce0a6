"""Connected components of a graph that is held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node.

    ``edges`` has the long columns ``a`` and ``b``, in any direction and with
    repeats.  Returns ``node, root`` for every node that has an edge to another
    node; unlinked nodes have no row.

    Alternates two steps until no edge changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Both are
    aggregations and joins, so no component is gathered in one task.
    """
    stars = stored(_clean(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))))
    before = None
    while True:
        stars = stored(_link_smaller(_link_larger(stars)))
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            break
        before = now
    return stars.union(stars.select("root", "root").distinct())


def _clean(stars: DataFrame) -> DataFrame:
    return stars.where("node <> root").distinct()


def _link_larger(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("root", "node")).toDF("at", "other")
    least = both.groupBy("at").agg(F.least("at", F.min("other")).alias("least"))
    larger = both.where("other > at").join(least, "at")
    return _clean(larger.select(F.col("other").alias("node"), F.col("least").alias("root")))


def _link_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").select("root", "least")
    return _clean(moved.union(least).toDF("node", "root"))
