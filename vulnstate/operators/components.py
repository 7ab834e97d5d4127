"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for an undirected graph given as ``(src, dst)`` pairs.

    ``component`` is the smallest node of the component. Nodes may be of any orderable
    type. Self-links, repeated edges and edges with a NULL end are ignored, so a node that
    has no other edge gets no row; an empty table gives an empty result.

    Each round applies the two star steps: every node links its larger neighbours to the
    smallest node near it, then hands its remaining parents to the smallest of them. Edges
    never grow in number, and chains shorten geometrically, so the rounds needed follow the
    logarithm of the longest path rather than its length. Each round is checkpointed to the
    shared checkpoint folder. A hub's minimum is combined before the shuffle, and joins are
    on one row per node, which adaptive execution can split when a hub is hot. That side grows
    with the graph, so it is merged, never broadcast.
    """
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent"))
        .distinct()
        .checkpoint()
    )
    seen = _digest(links)
    while seen[0]:
        links = _hand_to_smallest_parent(_link_to_smallest_neighbour(links)).checkpoint()
        now = _digest(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.withColumnRenamed("parent", "component").unionByName(roots)


def _link_to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Large-star step: neighbours larger than a node move to the smallest node it touches."""
    both = links.select(F.col("node").alias("hub"), F.col("parent").alias("near")).unionByName(
        links.select(F.col("parent").alias("hub"), F.col("node").alias("near"))
    )
    smallest = both.groupBy("hub").agg(F.min("near").alias("_min")).select(
        "hub", F.least("hub", "_min").alias("smallest")
    )
    return (
        both.where(F.col("near") > F.col("hub"))
        .join(smallest.hint("merge"), "hub")
        .select(F.col("near").alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _hand_to_smallest_parent(links: DataFrame) -> DataFrame:
    """Small-star step: a node and its other parents all move to its smallest parent."""
    smallest = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    others = (
        links.join(smallest.hint("merge"), "node")
        .where(F.col("parent") != F.col("smallest"))
        .select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    )
    return smallest.withColumnRenamed("smallest", "parent").unionByName(others).distinct()


def _digest(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum; equal digests mean that a round changed nothing."""
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, parent))")).first()
    return row[0], row[1]
