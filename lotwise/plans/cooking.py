"""Cooking and hand grading: their bounds, and how set points go with the soaking yield."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.scalar import months_before
from lotwise.operators.bounds import Bound, bounds_frame, fit, stack
from lotwise.plans.anomalies import FIT_SINCE
from lotwise.plans.rules import TABLE_RULES
from lotwise.plans.stages import cooking_lots, stage_scan
from lotwise.plans.yields import cooking_set_points, soaking_yield
from lotwise.sources.sinks import read_latest, write_version
from lotwise.sources.tables import Tables

DATASETS = ("pp_grading_grades", "pp_cooking", "pp_cooking_lot", "pp_cooking_readings")
RULES = [r for r in TABLE_RULES if r.dataset in DATASETS]


def cooking_frames(t: Tables) -> dict[str, DataFrame]:
    """The cooking and hand-grading tables that the plant records."""
    frames = {name: t[name] for name in DATASETS if name != "pp_cooking_lot" and name in t}
    if "pp_cooking" in frames or "pp_cooking_lot" in t:
        frames["pp_cooking_lot"] = cooking_lots(t, "created_at")
    return frames


def fit_cooking_bounds(t: Tables, store: str) -> list[Bound]:
    """Fit the rules of these tables and put their bounds into the thresholds table at
    ``store``; those of other tables stay as they are."""
    bounds = fit({name: stage_scan(df, FIT_SINCE) for name, df in cooking_frames(t).items()}, RULES)
    rows = bounds_frame(t.spark, bounds)
    try:
        rows = rows.unionByName(read_latest(t.spark, store).where(~F.col("dataset").isin(*DATASETS)))
    except FileNotFoundError:  # the first bounds of this table
        pass
    write_version(rows, store)
    return bounds


def values_outside(t: Tables, bounds: Sequence[Bound]) -> DataFrame:
    """Every value outside the bounds of at least one strategy, with those that flag it."""
    frames, value = cooking_frames(t), F.col("value")
    if not bounds:
        bounds = [Bound("", "", "", 0.0, False, None, None)]
    # One row per feature, at most as many as there are rules.
    ranges = (bounds_frame(t.spark, bounds).groupBy("dataset", "feature")
              .agg(F.collect_list(F.struct("strategy", "lower_bound", "upper_bound")).alias("ranges")))
    flags = F.filter("ranges", lambda r: (value < r["lower_bound"]) | (value > r["upper_bound"]))
    return (stack(frames, RULES, keep=["session_id", "created_at"]).join(F.broadcast(ranges), ["dataset", "feature"])
            .withColumn("flagged_by", F.array_sort(F.transform(flags, lambda r: r["strategy"]))).where(F.size("flagged_by") > 0)
            .select("dataset", "feature", "session_id", "created_at", "value", "flagged_by",
                    (F.size("flagged_by") == F.size("ranges")).alias("final_anomaly")))


def yield_by_cooking_set_points(t: Tables, as_of: str | _dt.datetime, months: int = 2) -> DataFrame:
    """Soaking yield of lots and sizes by the set points they were cooked at.

    A row cooked at several pairs of set points counts in each; one that was not cooked
    has neither.
    """
    pairs = cooking_set_points(t, months_before(as_of, months)).withColumn("was_cooked", F.lit(True))
    rows = soaking_yield(t, as_of, months)
    return (rows.join(pairs, (rows["lot_name"] == pairs["cd_lot"]) & (rows["grading_count"] == pairs["cd_count"]), "left")
            .groupBy(F.coalesce("was_cooked", F.lit(False)).alias("cooked"), "cooking_temp", "chilling_temp")
            .agg(F.count("*").alias("yield_rows"), F.count_distinct("lot_name").alias("lots"),
                 F.avg("soaking_yield").alias("avg_soaking_yield"), F.min("soaking_yield").alias("min_soaking_yield"),
                 F.max("soaking_yield").alias("max_soaking_yield")))
