"""Connected components by alternating stars, for graphs of any size.

Links are kept as (node, smaller node). Each round first hangs every node's larger
neighbours on its smallest neighbour, then every node's smaller neighbours on the
smallest of them. Links only ever move towards smaller nodes, so the rounds end when
each component is one star around its smallest node; chains shorten by half or more
each round. Every round is checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productmaster.sources.storage import checkpointed


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node of a link; label is its component's smallest node.

    ``links`` holds pairs in either order, repeats included. Links with a null end and
    links of a node to itself join nothing and are left out.
    """
    x, y = F.col(a), F.col(b)
    stars = checkpointed(
        links.where(x.isNotNull() & y.isNotNull() & (x != y))
        .select(F.greatest(x, y).alias("node"), F.least(x, y).alias("label"))
        .distinct()
    )
    while not _settled(stars):
        stars = checkpointed(_hang_smaller(_hang_larger(stars)).distinct())
    return stars.union(stars.select("label", "label").distinct())


def connected_components(edges: DataFrame, key: str = "key", node: str = "node") -> DataFrame:
    """(node, label) of nodes linked by shared keys; label is the component's smallest node.

    ``edges`` holds (key, node) rows. Each key is reduced once to links between its
    nodes and the smallest of them, so a key shared by many nodes adds one link a node.
    """
    known = edges.select(F.col(key).alias("_key"), F.col(node).alias("node")).dropna()
    smallest = known.groupBy("_key").agg(F.min("node").alias("_smallest"))
    labels = components_of_links(known.join(smallest, "_key"), "node", "_smallest")
    return (
        known.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("label", "node").alias("label"))
    )


def _hang_larger(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node next to it."""
    around = stars.select(F.col("label").alias("centre"), F.col("label").alias("near")).union(stars.select("node", "label"))
    smallest = around.groupBy("centre").agg(F.min("near").alias("_smallest"))
    return stars.join(smallest, stars["label"] == smallest["centre"]).select("node", F.col("_smallest").alias("label"))


def _hang_smaller(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("label").alias("_smallest"))
    moved = stars.join(smallest, "node").where(F.col("label") != F.col("_smallest"))
    return moved.select(F.col("label").alias("node"), F.col("_smallest").alias("label")).union(smallest)


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one link at most and no centre hangs on another node."""
    ends = stars.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select("label", F.lit(0), F.lit(1))
    )
    moving = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return moving.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()
