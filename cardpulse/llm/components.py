"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The least node reachable from every linked node, as (node, label).

    ``links`` has node columns ``a`` and ``b`` in any direction, repeats
    allowed.  Each round hangs the greater neighbours of a node, then the
    smaller ones, under the least of them, until nothing changes; the number of
    links never grows and rounds grow with the logarithm of the nodes.  Rounds
    are written below ``folder``.
    """
    spark = links.sparkSession

    def turn(edges: DataFrame) -> DataFrame:
        return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))

    def stars(around: DataFrame) -> DataFrame:
        """Links (a, b) with the least of a and all its b."""
        least = around.groupBy("a").agg(F.min("b").alias("least"))
        return around.join(least.select("a", F.least("a", "least").alias("least")), "a")

    edges, before, round_ = links.select("a", "b").filter("a <> b"), None, 0
    while True:
        large = stars(edges.union(turn(edges))).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.filter("a <> b").distinct()
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        hung = stars(downward)
        small = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            hung.select("a", F.col("least").alias("b"))
        )
        small.filter("a <> b").distinct().write.parquet(f"{folder}/round-{round_}")
        edges = spark.read.parquet(f"{folder}/round-{round_}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before, round_ = state, round_ + 1
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
