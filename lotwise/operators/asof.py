"""As-of join: for each row the latest event that came before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _period(at: str, days: int) -> Column:
    return F.floor(F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) / days)


def with_latest_before(rows: DataFrame, events: DataFrame, by: Sequence[str], days: int) -> DataFrame:
    """``rows`` with ``event``, the latest row of ``events`` with equal ``by`` that came 0 to
    ``days`` days before it, as a struct; null if there is none.

    Both have the columns ``by`` and a time ``at``, ``events`` also an ``id``; of events at
    the same time the one with the highest id counts. A missing key or time matches nothing.

    Rows and events are put in one order and each row takes the last event before it,
    so they are never paired. Events are copied into the period after their own, so a
    busy key is sorted period by period.
    """
    whole = [c for c in rows.columns]
    keyed = [*by, "at"]
    found = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    sides = [
        events.dropna(subset=keyed).select(
            *keyed, F.explode(F.array(_period("at", days), _period("at", days) + 1)).alias("period"), F.lit(0).alias("kind"),
            F.col("id").alias("event_id"), found.alias("event"), F.lit(None).alias("row")),
        rows.dropna(subset=keyed).select(
            *keyed, _period("at", days).alias("period"), F.lit(1).alias("kind"), F.lit(None).alias("event_id"),
            F.lit(None).alias("event"), F.struct(*whole).alias("row"))]
    order = Window.partitionBy(*by, "period").orderBy("at", "kind", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = sides[0].union(sides[1]).withColumn("event", F.last("event", ignorenulls=True).over(order)).where("kind = 1")
    in_time = F.col("event.at") >= F.col("at") - F.expr(f"interval {days} days")
    unkeyed = rows.where(" or ".join(f"`{c}` is null" for c in keyed))
    return latest.select("row.*", F.when(in_time, F.col("event")).alias("event")).union(
        unkeyed.select(*whole, F.lit(None).alias("event")))
