"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node and its smaller neighbours on the smallest of those.  Both steps
    are a minimum per node and a join, keep what is connected, and turn each
    component into a star in a number of rounds that grows with the logarithm
    of its size.  Edges are written to shared storage once a round, so lineage
    stays short and a lost executor costs one round at most.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    stars = materialize(edges.where("a != b")
                        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct(), "edges")
    before = None
    while (now := fingerprint(stars)) != before:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        stars, before = materialize(small, "edges"), now
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
