"""Finds periods in which a grading scale drifted.

A scale's weights per crate are smoothed by a moving average in which each session
counts for a fifth. Every month of a scale is smoothed on its own first; what came
before then adds a share that shrinks from session to session, so no task works
through a scale's whole history.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.quantiles import exact_quantiles
from lotwise.session import settled
from lotwise.sources.tables import Tables

SHARE = 0.2
# Sessions further than this many median deviations from the median weigh something else.
UNUSUAL = 3.5
NOISE = 1e-9


def _smoothed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The moving average of ``shift`` since the last row marked ``first``, starting from 0,
    and the share that a value before that row still has."""
    level, share = 0.0, 1.0
    for frame in frames:
        levels, shares = [], []
        for first, shift in zip(frame["first"].tolist(), frame["shift"].tolist()):
            if first:
                level, share = 0.0, 1.0
            level, share = SHARE * shift + (1 - SHARE) * level, (1 - SHARE) * share
            levels.append(level)
            shares.append(share)
        yield frame.assign(level=levels, share=shares)


def session_weights(t: Tables) -> DataFrame:
    """Median weight per crate and first reading of every grading session at a location."""
    readings = t["pp_grading_readings"].where("weight is not null and crates > 0")
    return readings.groupBy("location_id", "session_id").agg(
        F.median(F.col("weight") / F.col("crates")).alias("x"), F.min("epoch_date").alias("at"))


def _runs(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``run``, which counts the changes of direction so far."""
    window = Window.partitionBy(*by).orderBy(*order)
    changed = ~F.col("direction").eqNullSafe(F.lag("direction").over(window)) | (F.row_number().over(window) == 1)
    return rows.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(
        window.rowsBetween(Window.unboundedPreceding, 0))).drop("changed")


def scale_drift(t: Tables) -> DataFrame:
    """Unbroken runs of sessions at a location whose smoothed weight per crate is more than
    one standard deviation off its mean."""
    sessions = settled(session_weights(t))
    centre = exact_quantiles(sessions, ["location_id"], "x", [0.5], ["median"]).select("location_id", "median")
    gaps = sessions.join(centre, "location_id").withColumn("gap", F.abs(F.col("x") - F.col("median")))
    spread = exact_quantiles(gaps, ["location_id"], "gap", [0.5], ["mad"]).select("location_id", "mad")
    usual = gaps.join(spread, "location_id").where(F.col("gap") <= UNUSUAL * F.col("mad")).select("location_id", "session_id", "x", "at")
    moments = usual.groupBy("location_id").agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s"))
    month = Window.partitionBy("location_id", "month").orderBy("at", "session_id")
    series = usual.join(moments, "location_id").select(
        "location_id", "session_id", "at", F.trunc("at", "month").alias("month"), "s", (F.col("x") - F.col("m")).alias("shift"))
    series = series.withColumn("first", F.row_number().over(month) == 1)
    smoothed = settled(series.repartition("location_id", "month").sortWithinPartitions("location_id", "month", "at", "session_id")
                       .mapInPandas(_smoothed, "location_id string, session_id long, at timestamp_ntz, month date, s double, "
                                               "shift double, first boolean, level double, share double"))
    earlier = Window.partitionBy("location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    left_off = F.aggregate(F.collect_list("last").over(earlier), F.lit(0.0), lambda value, m: m["level"] + m["share"] * value)
    months = (smoothed.groupBy("location_id", "month")
              .agg(F.max_by(F.struct("level", "share"), F.struct("at", "session_id")).alias("last"))
              .select("location_id", "month", left_off.alias("left_off")))
    off = F.col("level") + F.col("share") * F.col("left_off")
    direction = F.when(off - F.col("s") > NOISE, "high").when(-F.col("s") - off > NOISE, "low")
    marked = smoothed.join(months, ["location_id", "month"]).withColumn("direction", direction)
    # Runs are counted within each month and then joined across months.
    parts = (_runs(marked, ["location_id", "month"], ["at", "session_id"]).groupBy("location_id", "month", "run", "direction")
             .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("n"), F.sum("shift").alias("shift"))
             .withColumnRenamed("run", "part"))
    whole = _runs(parts, ["location_id"], ["month", "part"]).where("direction is not null")
    return whole.groupBy("location_id", "direction", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("sessions"),
        (F.sum("shift") / F.sum("n")).alias("mean_shift")).drop("run")
