"""Connected components of an edge list by alternating large-star and small-star rounds.

The edges are rewritten, round after round, until every component is a star
whose centre is its smallest node (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014):

* large-star: every node links each larger neighbour to the smallest node of
  its neighbourhood (itself included);
* small-star: every node links itself and each smaller neighbour to the
  smallest of them.

Both keep the components and shrink their depth quickly: the number of rounds
grows with the logarithm of the component size, not with its diameter, so a
long chain of linked ids needs a few dozen rounds rather than one per link.
Each round is a grouped minimum (combined map-side, so a node with very many
neighbours costs partial minimums per task) and a join that emits one edge per
input edge; no pairs of neighbours are ever formed. The edge table is
checkpointed to the cluster's checkpoint folder every round, which keeps the
lineage short and lets a lost executor recompute from the last round only.

Groups that should be fully connected (for example every code mentioned in one
title) are passed as *star* edges from each member to the group's smallest
member: the same components, with edges linear in the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlake.storage import ensure_shared_root


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """(src, dst) edges linking every member of a group to the group's smallest member."""
    smallest = members.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    return (
        members.join(smallest, group_col)
        .where(F.col(node_col) != F.col("_hub"))
        .select(F.col(node_col).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """(child, parent) edges with child > parent, from undirected ``edges``."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    smallest = both.groupBy("child").agg(F.min("parent").alias("_m"))
    return (
        both.join(smallest, "child")
        .where(F.col("parent") > F.col("child"))
        .select(F.col("parent").alias("child"), F.least("child", "_m").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """(child, parent) edges with child > parent, from (child, parent) edges with child > parent."""
    smallest = edges.groupBy("child").agg(F.min("parent").alias("_m"))
    neighbours = edges.join(smallest, "child").select(F.col("parent").alias("child"), F.col("_m").alias("parent"))
    own = smallest.select("child", F.col("_m").alias("parent"))
    return neighbours.unionByName(own).where(F.col("child") != F.col("parent")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal for equal edge tables, different otherwise."""
    hashed = [F.sum(F.xxhash64("child", "parent", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *hashed).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id in the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (both
    directions are followed). Ids are compared as their type orders them; for
    strings that is code point order. Rounds go on until one changes nothing.
    """
    ensure_shared_root(edges.sparkSession)
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
        .distinct()
        .checkpoint()
    )
    before = _digest(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _digest(current)
        if after == before:
            break
        before = after
    # Every component is now a star around its smallest node.
    roots = current.select(F.col("child").alias("node"), F.col("parent").alias("_root"))
    labels = nodes.select("node").distinct().join(roots, "node", "left")
    return labels.select("node", F.coalesce("_root", "node").alias("component"))


def with_component_sizes(labels: DataFrame, size_col: str) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size_col))
    return labels.join(sizes, "component")
