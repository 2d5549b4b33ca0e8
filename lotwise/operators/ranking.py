"""Ranks in which ties share the mean of their positions (1, 2.5, 2.5, 4).

A window ordered over a whole table runs in one task. Instead:

1. rows are counted per distinct (rounded) value, a distributed aggregation;
2. a handful of quantile boundaries split the distinct values into ranges;
3. each range's row total gives, by a prefix sum over the few ranges, the
   number of rows before the range;
4. inside a range a window over its distinct values (not its rows) gives the
   rows before each value;
5. the value's mean position is joined back to the rows.

Only the boundaries (at most ``buckets`` numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, col: str, out: str = "rank", descending: bool = True,
                 scale: int | None = 12, buckets: int = 64) -> DataFrame:
    """Adds ``out``: the mean position of each row's value of ``col``.

    Values are compared after rounding to ``scale`` places (so summation noise
    cannot split a tie); NULL values get a NULL rank.
    """
    key = F.col(f"`{col}`").cast("double")
    if scale is not None:
        key = F.round(key, scale)
    keyed = df.withColumn("_rank_key", key)
    counts = (keyed.where(F.col("_rank_key").isNotNull())
              .groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_cnt")))

    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx("_rank_key", probs, 10_000).alias("b")).first()
    bounds = sorted(set(row["b"] or []))

    # Range index in rank order: range 0 holds the values ranked first.
    above = [F.when(F.col("_rank_key") > F.lit(b), 1).otherwise(0) for b in bounds]
    idx = sum(above[1:], above[0]) if above else F.lit(0)
    if descending:
        idx = F.lit(len(bounds)) - idx
    counts = counts.withColumn("_range", idx)

    totals = counts.groupBy("_range").agg(F.sum("_cnt").alias("_range_rows"))
    prefix = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_rows").over(prefix), F.lit(0))
                            .alias("_offset"))

    order = F.col("_rank_key").desc() if descending else F.col("_rank_key").asc()
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.join(F.broadcast(offsets), "_range")
              .select("_rank_key",
                      (F.col("_offset") + F.coalesce(F.sum("_cnt").over(inside), F.lit(0))
                       + (F.col("_cnt") + 1) / 2.0).alias(out)))
    return keyed.join(ranked, "_rank_key", "left").drop("_rank_key")
