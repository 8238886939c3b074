"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Every row is a leaf with a digest.  Leaves are ordered within groups, such as
languages; every eight neighbours become one node, whose digest is that of
their digests, until one node is left.  The groups' top nodes are joined in the
same way to the root.

Nodes are stored by content: a record says which children a digest has.  A proof
is found by going down from the root: the digits of a leaf's place, in base
eight, choose a child at every level, and the children not chosen are the proof,
read from the leaf upwards.  Leaves with the same first digits share that part of
the way, so all proofs together need one join per level, each an eighth of the
size of the next.

Repeated rows are leaves of their own; leaves equal in order follow by digest.
An empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widewright.llm.batches import quoted
from widewright.operators.numbering import number_rows, number_rows_within
from widewright.session import fresh_location, stored_copy

FAN_OUT = 8


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row's values: each as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a manifest, from the leaves' parents upwards."""

    root: str | None
    leaves: DataFrame  # the given rows with __tree and __place
    levels: list[DataFrame]  # records digest, children of the groups' nodes
    groups: DataFrame  # one row per group: __tree and its place among the groups
    group_levels: list[DataFrame]  # records of the nodes above the groups


def _grow(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Join the nodes (``tree, place, size, digest``) of every tree level by level; returns the records and the top nodes."""
    spark = nodes.sparkSession
    location = fresh_location(spark, name)
    size = nodes.agg(F.max("size")).first()[0] or 0
    levels, tops = [], nodes.where("size = 1").select("tree", "digest")
    while size > 1:
        neighbours = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"), F.ceil(F.max("size") / FAN_OUT).alias("size")
        )
        children = neighbours.select("tree", "place", "size", F.transform("nodes", lambda n: n["digest"]).alias("children"))
        level = children.withColumn("digest", _joined(F.col("children")))
        level.write.parquet(f"{location}/{len(levels)}")
        nodes = spark.read.schema(level.schema).parquet(f"{location}/{len(levels)}")
        levels.append(nodes.select("digest", "children"))
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
        size = -(-size // FAN_OUT)
    return levels, tops


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str = "leaf") -> Manifest:
    """Store the manifest of ``rows``, whose digests are in the column ``digest``.

    ``group`` is the column whose values have a tree each, NULL first, then by
    their bytes; ``order`` sorts the leaves of a tree.
    """
    # Sorting reads its input twice, so the digests of the texts are stored first.
    placed = number_rows_within(stored_copy(rows, "manifest_leaves"), [group], [*order, digest], "__place", size="__size", first="__tree")
    placed = placed.withColumn("__place", F.col("__place") - 1)
    levels, tops = _grow(
        placed.select(F.col("__tree").alias("tree"), F.col("__place").alias("place"), F.col("__size").alias("size"),
                      F.col(quoted(digest)).alias("digest")), "manifest_nodes",
    )
    groups = stored_copy(number_rows(tops, ["tree"], "place").withColumn("place", F.col("place") - 1), "manifest_groups")
    group_levels, root = _grow(
        groups.select(F.lit(0).alias("tree"), "place", F.lit(groups.count()).alias("size"), "digest"), "manifest_group_nodes"
    )
    found = root.first()
    return Manifest(found and found.digest, placed.drop("__size"), levels, groups.select(F.col("tree").alias("__tree"), "place"), group_levels)


_PATH = "array<struct<before string, after string>>"


def _step(children: Column, digit: Column) -> Column:
    """The children left and right of the chosen one, as one segment of a path."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "").alias("after"))


def _descend(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Go from ``nodes`` (``digest, place, path``) down through ``levels``; nodes that a level doesn't know stay."""
    for level in reversed(levels):
        found = nodes.join(level, "digest", "left")
        known = F.col("children").isNotNull()
        chosen = found.select(
            *[c for c in nodes.columns if c != "digest"], "children",
            F.posexplode(F.coalesce("children", F.array("digest"))).alias("digit", "digest"),
        )
        nodes = chosen.withColumns({
            "path": F.when(known, F.concat("path", F.array(_step(F.col("children"), F.col("digit"))))).otherwise(F.col("path")),
            "place": F.when(known, F.col("place") * FAN_OUT + F.col("digit")).otherwise(F.col("place")),
        }).drop("children", "digit")
    return nodes


def leaf_proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The leaves with ``subroot`` (their group's top node), ``root`` and ``path``, the proof from the leaf upwards.

    ``requests`` is a filtered ``manifest.leaves``; all leaves by default.  Each
    segment of ``path`` holds the digests before and after the chosen one.  Columns
    of the rows with one of these names are replaced.
    """
    leaves = manifest.leaves if requests is None else requests
    spark = leaves.sparkSession
    top = spark.createDataFrame([(manifest.root, 0)] if manifest.root else [], "digest string, place long")
    groups = _descend(top.withColumn("path", F.array().cast(_PATH)), manifest.group_levels).join(manifest.groups, "place").select(
        "digest", F.col("digest").alias("subroot"), "__tree", F.lit(0).cast("long").alias("place"), "path"
    )
    # The last level isn't spread out: each leaf picks its own digit from its parent's record.
    parents = _descend(groups, manifest.levels[1:])
    if manifest.levels:
        parents = parents.join(manifest.levels[0], "digest", "left")
    else:
        parents = parents.withColumn("children", F.lit(None).cast("array<string>"))
    parents = parents.select([F.col(c).alias(f"__parent_{c.strip('_')}") for c in ("__tree", "place", "subroot", "path", "children")])
    here = (F.col("__tree") == F.col("__parent_tree")) & (F.floor(F.col("__place") / FAN_OUT) == F.col("__parent_place"))
    children, upper = F.col("__parent_children"), F.col("__parent_path")
    last = F.array(_step(children, F.pmod("__place", F.lit(FAN_OUT)).cast("int")))
    added = {
        "subroot": F.col("__parent_subroot"), "root": F.lit(manifest.root),
        "path": F.reverse(F.when(children.isNull(), upper).otherwise(F.concat(upper, last))),
    }
    kept = [c for c in leaves.columns if c not in ("__tree", "__place") and c.lower() not in added]
    return leaves.join(parents, here).select(*[F.col(quoted(c)) for c in kept], *[v.alias(c) for c, v in added.items()])


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf upwards and left to right."""
    return _joined(F.transform(path, lambda s: F.concat(s["before"], s["after"])))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and its proof: the manifest's own only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))
