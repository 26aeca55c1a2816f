"""Graph, similarity and ranking operators agree with direct Python computations."""

from __future__ import annotations

import itertools
import random

from mentionlake.operators.components import connected_components, star_edges, with_component_sizes


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(root(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)] + ["", "Z", "a b", "é"]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # A long chain and a self loop.
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)] + [("n000", "n000")]
    nodes += [f"c{i:02d}" for i in range(31)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, edges)


def test_star_edges_and_sizes(spark):
    members = spark.createDataFrame([("g1", "b"), ("g1", "a"), ("g1", "c"), ("g2", "d"), ("g2", "d")], "g string, m string")
    edges = {tuple(r) for r in star_edges(members, "g", "m").select("src", "dst").collect()}
    assert {frozenset(e) for e in edges if e[0] != e[1]} == {frozenset(("a", "b")), frozenset(("a", "c"))}
    labels = connected_components(members.select("m").withColumnRenamed("m", "node"), star_edges(members, "g", "m"))
    sizes = {r["node"]: r["size"] for r in with_component_sizes(labels, "size").collect()}
    assert sizes == {"a": 3, "b": 3, "c": 3, "d": 1}


def _jaccard(a, b):
    return len(a & b) / len(a | b)
