"""Connected components by alternating large-star and small-star steps.

Each step relinks a node's neighbours to the smallest node around it: a large
star moves the larger neighbours, a small star the smaller ones and the node
itself.  Alternating them turns every component into a star around its
smallest node in about log(n) rounds.  A node's smallest neighbour comes from
a map-side combined minimum that is joined back, so the neighbours of a hub
are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import discard, only_result, saved


def _relinked(links: DataFrame) -> DataFrame:
    """(node, near) links moved to the smallest ``near`` of their node."""
    smallest = links.groupBy("node").agg(F.min("near").alias("smallest"))
    return links.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
    )).alias("link")).select("link.*")
    return _relinked(both).where("near > node").select(
        F.col("near").alias("a"), F.least("node", "smallest").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    moved = _relinked(edges.select(F.col("a").alias("node"), F.col("b").alias("near")))
    return moved.select(
        F.explode(F.array("near", "node")).alias("a"), F.col("smallest").alias("b")
    ).where("a > b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node, or none."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").count() == 0


@only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``): the smallest node reachable over the edges.

    ``edges`` has two bigint columns, ``a`` and ``b``.  Self-links are
    ignored, repeated links count once, and no edges give no rows.  The
    smallest node of a component has a row too.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        before, edges = edges, saved(_small_star(_large_star(edges)))
        discard(before)
        if _are_stars(edges):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
