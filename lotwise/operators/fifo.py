"""First in, first out: which stock a demand used up.

Stock lies end to end on one axis of weight, in the order of its arrival, and so
does what each demand takes: an interval that begins where the demand before it
ended, or where stock begins that is still fresh. Allocation is then a join of
overlapping intervals.

Where a demand's interval ends depends on all demands before it, but only through
one number that each of them holds between two bounds. Such steps can be joined
into one, so the steps of every month are joined on their own first; what the months
before left off is then one more number for each month.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import settled

# Amounts are counted in millionths, so that sums are exact.
PARTS = 1_000_000
# Length of the pieces of the axis on which stock and demand meet.
CELL = 5_000 * PARTS
_ANY = 1 << 62


def running_total(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``total``, the sum of ``parts`` up to each row in order of ``order`` (the
    time ``at`` first), from monthly sums and sums within the month."""
    month = F.trunc("at", "month")
    rows = rows.withColumn("month", month)
    earlier = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(*by, "month").agg(F.sum("parts").alias("sum")).select(
        *by, "month", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*by, "month").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("within", F.sum("parts").over(within)).join(months, [*by, "month"])
            .withColumn("total", F.col("earlier") + F.col("within")).drop("earlier", "within"))


def _joined_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the bounds ``low`` and ``high`` of each row by those that do what all steps
    since the last row marked ``first`` do together. The upper bound of a step wins."""
    bottom = top = 0
    for frame in frames:
        lows, highs = [], []
        for first, low, high in zip(frame["first"].tolist(), frame["low"].tolist(), frame["high"].tolist()):
            if first:
                bottom, top = -_ANY, _ANY
            bottom, top = min(max(bottom, low), high), min(max(top, low), high)
            lows.append(bottom)
            highs.append(top)
        yield frame.assign(low=lows, high=highs)


def allocated(stock: DataFrame, demand: DataFrame, by: Sequence[str], days: int) -> DataFrame:
    """What each demand takes from which stock: ``id`` of the demand, ``stock_id``, ``amount``.

    Both frames have the columns ``by``, ``id``, the time ``at`` and ``amount``. Demands,
    by time and id, take what earlier ones left of stock that came 0 to ``days`` days
    before them, oldest first, equally old stock by id. What no stock covers has a null
    ``stock_id``. Rows with a missing key or time, and amounts of 0 or less, take no part,
    but such a demand's amount is uncovered.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.dropna(subset=[*by, "at", "id"])

    def parts(rows: DataFrame) -> DataFrame:
        return rows.select(*by, "id", "at", F.round(F.col("amount") * PARTS).cast("long").alias("parts")).where("parts > 0")

    stock, every = settled(usable(parts(stock))), settled(parts(demand))
    demand = usable(every)

    def event(rows: DataFrame, kind: int, at: Column | str = "at", amount: Column | int = 0) -> DataFrame:
        return rows.select(*by, "id", F.col(at) if isinstance(at, str) else at,
                           (F.lit(amount) if isinstance(amount, int) else amount).cast("long").alias("parts"), F.lit(kind).alias("kind"))

    # How much stock had come, and how much was too old, at the time of each demand.
    oldest = (F.col("at") - F.expr(f"interval {days} days")).alias("at")
    seen = settled(running_total(event(stock, 1, amount=F.col("parts")).union(event(demand, 2)).union(event(demand, 0, oldest)),
                                 by, ["at", "kind", "id"]))
    stock_places = seen.where("kind = 1").select(*by, F.col("id").alias("stock_id"), (F.col("total") - F.col("parts")).alias("from"),
                                                 F.col("total").alias("to"))
    levels = seen.where("kind <> 1").groupBy(*by, "id").agg(
        F.max(F.when(F.col("kind") == 2, F.col("total"))).alias("arrived"), F.max(F.when(F.col("kind") == 0, F.col("total"))).alias("expired"))
    month = Window.partitionBy(*by, "month").orderBy("at", "id")
    steps = (running_total(demand, by, ["at", "id"]).join(levels, [*by, "id"])
             .withColumn("high", F.col("arrived") - F.col("total"))
             .withColumn("low", F.col("expired") - F.col("total") + F.col("parts"))
             .withColumn("first", F.row_number().over(month) == 1).drop("arrived"))
    joined = settled(steps.repartition(*by, "month").sortWithinPartitions(*by, "month", "at", "id")
                     .mapInPandas(_joined_steps, steps.schema))
    earlier = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    left_off = F.aggregate(F.collect_list("bounds").over(earlier), F.lit(0).cast("long"),
                           lambda value, m: F.least(F.greatest(value, m["low"]), m["high"]))
    months = (joined.groupBy(*by, "month").agg(F.max_by(F.struct("low", "high"), F.struct("at", "id")).alias("bounds"))
              .select(*by, "month", left_off.alias("left_off")))
    slack = F.least(F.greatest("left_off", "low"), "high")
    begins = F.greatest(F.lag("slack").over(month), F.when(F.col("first"), F.col("left_off"))) + F.col("total") - F.col("parts")
    placed = settled(joined.join(months, [*by, "month"]).withColumn("slack", slack).select(
        *by, "id", F.greatest(begins, "expired").alias("start"), (F.col("slack") + F.col("total")).alias("end")))

    def cells(start: str, end: str) -> Column:
        return F.explode(F.sequence(F.expr(f"`{start}` div {CELL}"), F.expr(f"(`{end}` - 1) div {CELL}")))

    taken = placed.where("end > start").select(*by, "id", "start", "end").withColumn("cell", cells("start", "end"))
    held = stock_places.withColumn("cell", cells("from", "to"))
    begin, stop = F.greatest("start", "from"), F.least("end", "to")
    # Two intervals that share several cells meet in the first of them.
    pairs = (taken.join(held, [*by, "cell"]).where((begin < stop) & (F.col("cell") == F.expr(f"greatest(start, `from`) div {CELL}")))
             .select("id", "stock_id", (stop - begin).alias("parts")))
    missing = (every.select("id", "parts").union(placed.where("end > start").select("id", (F.col("start") - F.col("end")).alias("parts")))
               .groupBy("id").agg(F.sum("parts").alias("parts")).where("parts > 0"))
    return (pairs.unionByName(missing.withColumn("stock_id", F.lit(None).cast(stock.schema["id"].dataType)))
            .select("id", "stock_id", (F.col("parts") / float(PARTS)).alias("amount")))
