"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for ``edges`` (a, b): root is the smallest node of the component.
    Roots themselves have no row.

    Two steps alternate until nothing changes: every node passes its larger neighbours to
    its smallest neighbour, then its smaller ones. Chains shorten by half or more each
    time, and no step gathers a component in one place: a node's smallest neighbour is an
    aggregate that is joined back to its edges.
    """
    edges = stored(edges.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
