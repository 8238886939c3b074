"""The manifest against a plain-Python Merkle tree, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from widewright.llm.manifest import build_manifest, folded_root, leaf_proofs, proof_digest, row_digest

SCHEMA = "id long, kind string, text string, place string, `a.b` int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def climb(nodes):
    """The top node and, for every leaf, its (before, after) siblings from the leaf upwards."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for i in under[j]:
                    paths[i].append((nodes[run[0]:j], nodes[j + 1:run[-1] + 1]))
        nodes, under = [sha(*[nodes[j] for j in run]) for run in runs], [[i for j in run for i in under[j]] for run in runs]
    return nodes[0], paths


def brute_force(rows):
    kinds = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        kinds.setdefault(r[1], []).append(leaf(r))
    order = sorted(kinds, key=lambda k: (k is not None, (k or "").encode()))
    trees = [climb(kinds[k]) for k in order]
    root, upper = climb([top for top, _ in trees])
    return root, sorted(
        (digest, top, sha(*["".join(a + b) for a, b in path + above]))
        for k, (top, paths), above in zip(order, trees, upper) for digest, path in zip(kinds[k], paths)
    )


def tables():
    rng = random.Random(9)
    text = ["", None, "é" * 5, "x" * 10_000, "same"]
    yield [(1, None, None, "p", 1)]
    yield [(i, "en", "t", None, None) for i in range(9)]
    yield [(rng.choice([None, *range(300)]), rng.choice([None, "", "en", "en", "en", "é", "z"]), rng.choice(text), "p", i) for i in range(700)]
    yield [(i % 3, f"kind {i}", None, "p", 0) for i in range(70)] + [(5, "kind 1", "copy", "p", 0)] * 20


@pytest.mark.parametrize("rows", tables())
def test_manifest_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("leaf", row_digest([F.col(c) for c in ("id", "kind", "text")]))
    manifest = build_manifest(df, "kind", ["id"])
    proofs = leaf_proofs(manifest)
    assert proofs.columns == ["id", "kind", "text", "place", "a.b", "leaf", "subroot", "root", "path"]
    got = proofs.select("leaf", "subroot", proof_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    root, want = brute_force(rows)
    assert manifest.root == root and {r.folded for r in got} == {root}
    assert sorted(tuple(r)[:3] for r in got) == want


def test_changed_rows_do_not_fold_to_the_root(spark):
    df = spark.range(100).select("id", F.lit("k").alias("kind"), row_digest([F.col("id")]).alias("leaf"))
    manifest = build_manifest(df, "kind", ["id"])
    some = leaf_proofs(manifest, manifest.leaves.where("id % 10 = 3"))
    changed = F.when(F.col("id") == 33, row_digest([F.lit("34")])).otherwise(F.col("leaf"))
    kept = some.where(folded_root(changed, F.col("path")) == F.col("root")).collect()
    assert sorted(r.id for r in kept) == [i for i in range(3, 100, 10) if i != 33]


def test_empty_table(spark):
    manifest = build_manifest(spark.createDataFrame([], "id long, kind string, leaf string"), "kind", ["id"])
    assert manifest.root is None and leaf_proofs(manifest).collect() == []
