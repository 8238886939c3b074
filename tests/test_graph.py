"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from tests.conftest import moved_rows
from widewright.operators.graph import connected_components
from widewright.operators.spread import spread_scores


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in edges:
        if node is None or hub is None:
            continue
        if hub in by_hub:
            a, b = find(node), find(by_hub[hub])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_hub[hub] = node
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"P{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), f"A{rng.randint(0, 80)}") for _ in range(150)]
    edges += [(f"P{i:03d}", f"CHAIN{i}") for i in range(100, 119)] + [(f"P{i + 1:03d}", f"CHAIN{i}") for i in range(100, 119)]
    edges += [("P000", None), (None, "A1")]
    n = spark.createDataFrame([(x,) for x in nodes], "node STRING")
    e = spark.createDataFrame(edges, "node STRING, hub STRING")
    got = {r.node: r.component for r in connected_components(n, e).collect()}
    assert got == union_find(nodes, edges)


def layers(spark, n):
    """Edges of ``n`` layers of 20 nodes, each linked to the next through 10 hubs."""
    rows = [(f"P{layer + side}-{i}", f"A{layer}-{h}") for layer in range(n) for side in (0, 1) for i in range(20) for h in range(10)]
    return spark.createDataFrame(rows, "node STRING, hub STRING").repartition(4), len(rows)


def test_rounds_of_components_move_labels_not_edges(spark):
    edges, n = layers(spark, 40)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = moved_rows(spark)
        found = connected_components(edges.select("node"), edges).collect()
        moved = moved_rows(spark) - before
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == 41 * 20 and {r.component for r in found} == {"P0-0"}
    assert moved < 13 * n, moved / n


def test_rounds_of_spreading_move_scores_not_edges(spark):
    edges, n = layers(spark, 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = moved_rows(spark)
        found = spread_scores(edges, spark.createDataFrame([("A0-0", 0.5)], "hub STRING, score DOUBLE")).collect()
        moved = moved_rows(spark) - before
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == 11 * 20 and abs(sum(r.score for r in found) - 1 / 3) < 1e-9
    assert moved < 40 * n, moved / n
