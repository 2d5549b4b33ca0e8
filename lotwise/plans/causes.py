"""Looks for what unusual grading yields have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.scalar import ratio
from lotwise.operators.bounds import Bound
from lotwise.plans.yields import receipt_grading
from lotwise.sources.tables import Tables


def unusual_yield_causes(t: Tables, bounds: Sequence[Bound]) -> DataFrame:
    """Per farmer, grading location, plant and month: receipt lines graded, those with an
    unusual yield, and how much more frequent these are than among all.

    A yield is low or high if it is outside all ``bounds`` on that side.
    """
    low = F.greatest(*[F.when(F.col("grading_yield") < b.lower, 0).otherwise(1) for b in bounds]) == 0
    high = F.greatest(*[F.when(F.col("grading_yield") > b.upper, 0).otherwise(1) for b in bounds]) == 0
    lines = t["grn_items"].select("grn_item_id", "indent_item_id", F.date_format("created_at", "yyyy-MM").alias("month"))
    farmers = t["indent_items"].select("indent_item_id", F.col("farmer").cast("string").alias("farmer"))
    places = t["pp_grading"].select("session_id", F.col("location_id").alias("location"), F.col("tenant_id").alias("plant"))
    cases = (receipt_grading(t).where("grading_yield is not null").select("grn_item_id", "session_id", "grading_yield")
             .join(lines, "grn_item_id").join(farmers, "indent_item_id", "left").join(places, "session_id"))
    counts = (cases.withColumn("low", low).withColumn("high", high)
              .unpivot(["grading_yield", "low", "high"], ["farmer", "location", "plant", "month"], "factor", "value")
              .groupBy("factor", "value")
              .agg(F.count("*").alias("cases"), F.count_if("low").alias("low_cases"), F.count_if("high").alias("high_cases"),
                   F.avg("grading_yield").alias("avg_yield")))
    # Every factor covers all cases.
    factor, odd = Window.partitionBy("factor"), F.col("low_cases") + F.col("high_cases")
    return counts.withColumn("lift", ratio(odd / F.col("cases"), F.sum(odd).over(factor) / F.sum("cases").over(factor)))
