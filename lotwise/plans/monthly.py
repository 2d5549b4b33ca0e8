"""Keeps anomaly bounds current from stored monthly summaries.

A summary holds, for one feature and month, the number of values, their sums and a
quantile sketch. Sketches can be merged, so the bounds up to any month follow from
the summaries alone, and a new month's run reads only that month's rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.scalar import exact
from lotwise.operators.bounds import bound_for, stack
from lotwise.plans.anomalies import FIT_SINCE, SCORED_TABLES, stage_frames
from lotwise.plans.rules import TABLE_RULES
from lotwise.sources.sinks import append_snapshot, read_history
from lotwise.sources.tables import Tables

# Size of a sketch; ranks are off by some 0.13% of the values.
SKETCH = 4000
# Ranks at which a merged sketch is read to get the median distance from the median.
POINTS = 1000


def summarise(t: Tables, month: str | None = None) -> DataFrame:
    """One summary per dataset, feature and month with rows; of one month (its first day) if given."""
    first = F.to_date(F.date_format("created_at", "yyyy-MM-01"))
    frames = {}
    for name, df in stage_frames(t, SCORED_TABLES, FIT_SINCE).items():
        if month is not None:
            df = df.where(f"created_at >= timestamp_ntz'{month} 00:00:00' and created_at < timestamp_ntz'{month} 00:00:00' + interval 1 month")
        frames[name] = df.withColumn("month", first)
    value = exact("value")
    return stack(frames, [r for r in TABLE_RULES if r.dataset in frames], keep=["month"]).groupBy("dataset", "feature", "month").agg(
        F.count("value").alias("n"), F.sum(value).alias("sum"), F.sum(value * value).alias("squares"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"))


def store_summaries(t: Tables, store: str, month: str | None = None) -> None:
    """Add summaries to ``store``. Those of a month that is loaded again replace the earlier ones."""
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    append_snapshot(summarise(t, month), store, run)


def monthly_bounds(t: Tables, store: str) -> DataFrame:
    """Bounds per dataset, feature, strategy and month, fitted on all values up to the month's end.

    Only summaries are read. One row per feature and month reaches the driver, which
    turns it into bounds.
    """
    newest = F.rank().over(Window.partitionBy("dataset", "month").orderBy(F.col("snapshot").desc()))
    summaries = read_history(t.spark, store).withColumn("age", newest).where("age = 1")
    so_far = Window.partitionBy("dataset", "feature").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select("dataset", "feature", "month", *[F.sum(c).over(so_far).alias(c) for c in ("n", "sum", "squares")],
                              F.kll_merge_agg_double("sketch", F.lit(SKETCH)).over(so_far).alias("sketch"))
    ranks = F.array(*[F.lit(i / POINTS) for i in range(POINTS + 1)])
    some = merged.where("n > 0").select("*", F.kll_sketch_get_quantile_double("sketch", ranks).alias("points")).select(
        "dataset", "feature", "month", "n", "sum", "squares", F.get("points", F.lit(POINTS // 4)).alias("q1"),
        F.get("points", F.lit(POINTS // 2)).alias("median"), F.get("points", F.lit(3 * POINTS // 4)).alias("q3"), "points")
    gaps = F.array_sort(F.transform("points", lambda x: F.abs(x - F.col("median"))))
    mean = F.col("sum") / F.col("n")
    variance = (F.col("squares") - F.col("sum") * mean) / F.nullif(F.col("n") - 1, F.lit(0))
    found = some.select("dataset", "feature", "month", "n", "q1", "median", "q3", F.get(gaps, F.lit(POINTS // 2)).alias("mad"),
                        mean.cast("double").alias("mean"), F.sqrt(F.greatest(variance.cast("double"), F.lit(0.0))).alias("sd"))
    rows = []
    for r in found.unionByName(merged.where("n = 0").select("dataset", "feature", "month", "n"), allowMissingColumns=True).collect():
        for rule in TABLE_RULES:
            if (rule.dataset, rule.feature) == (r["dataset"], r["feature"]):
                b = bound_for(rule, r.asDict())
                rows.append((b.dataset, b.feature, b.strategy, r["month"], b.lower, b.upper, r["n"]))
    return t.spark.createDataFrame(rows, "dataset string, feature string, strategy string, month date, "
                                         "lower_bound double, upper_bound double, fitted_values bigint")
