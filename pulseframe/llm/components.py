"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.storage import new_run_dir, write_and_reload


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node; links: a, b (longs); result: node, root.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones and itself, over to the smallest node
    among them.  The links turn into stars around the smallest nodes in a number
    of rounds that grows with the logarithm of their length.
    """
    spark = links.sparkSession
    edges = write_and_reload(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .distinct(), new_run_dir(spark, "links"))
    state = None
    while True:
        near = _both_ways(edges)
        least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        edges = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = write_and_reload(edges, new_run_dir(spark, "links"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
