"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import settled


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for the nodes of ``links`` (``a``, ``b``), where the root is the smallest node reached.

    Each round every node takes the smallest label among its own and its neighbours', and
    then the label that this one has by now, so labels travel twice as far each time.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        seen = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(seen, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("next"), "root")
        ahead = labels.select(F.col("node").alias("at"), F.col("root").alias("jump"))
        moved = settled(lower.join(ahead, F.col("next") == F.col("at"), "left")
                        .select("node", F.least("next", "jump").alias("root"), (F.least("next", "jump") < F.col("root")).alias("moved")))
        if not moved.where("moved").limit(1).count():
            return labels
        labels = moved.drop("moved")
