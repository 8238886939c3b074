"""Spread scores over a network of nodes and the hubs they share, to a fixed point."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widewright.operators.layout import kept_by_key
from widewright.session import fresh_location


def spread_scores(edges: DataFrame, start: DataFrame, share: float = 0.5, rest: float = 1e-12) -> DataFrame:
    """How much of the hubs' own scores reaches every node: ``node, score``.

    ``edges`` has distinct pairs ``node, hub``; ``start`` has ``hub, score``, the
    score that a hub has of its own.  Everything passes on ``share`` of its score,
    in equal parts over its links.  So what is on its way shrinks by that factor
    with every step, and the rounds end when less than ``rest`` of the first
    scores is left.

    The links are kept twice, by node and by hub, so a round moves only scores:
    those on their way to one node or hub are added up before they move.  Every
    round is written, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    work = fresh_location(spark, "spread")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def links(column: str) -> DataFrame:
        return written(edges.groupBy(column).agg((F.lit(share) / F.count(F.lit(1))).alias("part")), f"{column}s")

    def passed_on(scores: DataFrame, links: DataFrame, start: str, end: str) -> DataFrame:
        return links.join(scores, start).groupBy(end).agg(F.sum(F.col("score") * F.col("part")).alias("score"))

    edges = written(edges, "edges")
    with kept_by_key(edges.join(links("node"), "node"), "node") as by_node, kept_by_key(edges.join(links("hub"), "hub"), "hub") as by_hub:
        moving, left = start.select("hub", "score"), 1.0
        for i in count(1):
            at_nodes = written(passed_on(moving, by_hub, "hub", "node"), f"nodes/{i}")
            left *= share * share
            if left < rest:
                break
            moving = passed_on(at_nodes, by_node, "node", "hub")
    arrived = spark.read.schema(at_nodes.schema).parquet(*[f"{work}/nodes/{n}" for n in range(1, i + 1)])
    return arrived.groupBy("node").agg(F.sum("score").alias("score"))
