"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.text import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and component, its smallest node.

    links has columns a and b, in any order and number. Each round links all
    larger neighbours of a node, then all smaller ones, to the smallest among
    them, until every component is a star around its smallest node.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        star = staged(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                      .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        settled = star.exceptAll(edges).isEmpty() and edges.exceptAll(star).isEmpty()
        edges = star
        if settled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
