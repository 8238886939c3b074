"""Connected components of a bipartite graph (nodes linked through shared hubs).

Parties are linked when they share an agreement.  Building party-to-party
edges would emit every pair inside an agreement, so the graph is kept
bipartite: party -- agreement edges.  Labels spread by min-label propagation:
each hub takes the smallest label of its nodes, each node the smallest label
of its hubs, and every round also jumps a node to its label's own label, which
roughly doubles the distance covered per round.

The edges are kept twice, by node and by hub, so a round moves only labels, and
those for one hub or node combine before they move.  One component may hold a
large share of all nodes.  New labels are written as Parquet before they are
joined with each other: adaptive execution splits a hot key only when both sides
of a join come straight from a shuffle, not from an aggregate.  The written
tables also cut the lineage, so a lost executor costs at most one round.  A
round's tables are deleted once the next round is complete.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widewright.operators.layout import kept_by_key
from widewright.session import fresh_location, remove_location


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable through shared hubs.

    ``nodes`` has one column ``node``; ``edges`` has columns ``node`` and
    ``hub``.  Returns ``node, component``.  Rounds go on until no label
    changes; labels only ever decrease, so that happens for every graph.
    """
    spark = nodes.sparkSession
    work = fresh_location(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    edges = written(edges.where(F.col("node").isNotNull() & F.col("hub").isNotNull()).distinct(), "edges")
    labels = written(
        nodes.where(F.col("node").isNotNull()).distinct().select("node", F.col("node").alias("label")), "round=0/labels"
    )
    with kept_by_key(edges, "node") as by_node, kept_by_key(edges, "hub") as by_hub:
        for i in count(1):
            hubs = by_node.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
            # A node's candidates are its hubs' labels and its own label, so one grouped
            # minimum gives the new label and carries the old one along.
            candidates = by_hub.join(hubs, "hub").select(
                "node", F.col("hub_label").alias("label"), F.lit(None).cast(labels.schema["label"].dataType).alias("old")
            ).unionByName(labels.select("node", "label", F.col("label").alias("old")))
            step = written(
                candidates.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")), f"round={i}/step"
            )
            jumps = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
            done = written(
                step.join(jumps, "label", "left").select(
                    "node", F.least("label", "next").alias("label"), (F.least("label", "next") != F.col("old")).alias("changed")
                ), f"round={i}/labels",
            )
            labels = done.select("node", "label")
            remove_location(spark, f"{work}/round={i - 1}")
            if done.where("changed").isEmpty():
                return labels.withColumnRenamed("label", "component")
