"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import settled


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for the nodes of ``links`` (``a``, ``b``); the root is the
    smallest node that links lead to.

    Every round points each node's larger and then its smaller neighbours at the
    smallest one, which at least halves long paths. Links stay a distributed table
    of at most its first size; rounds end when one changes nothing.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        # Written first: the join can then split a node that very many others point at.
        lowest = settled(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = settled(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(lowest).distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
