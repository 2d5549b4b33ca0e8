"""Replays the anomaly bounds month by month, to see how many alarms they would have raised."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.bounds import bound_for, stack
from lotwise.plans.anomalies import SCORED_TABLES, stage_frames
from lotwise.plans.rules import TABLE_RULES
from lotwise.session import settled
from lotwise.sources.tables import Tables

KEYS = ["dataset", "feature", "month"]
# Ranges of about equally many values that each feature is cut into.
RANGES = 200
QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _ranged(counts: DataFrame) -> DataFrame:
    """``counts`` with ``range``, the number of the range of its feature that a value lies in."""
    cuts = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    edges = {(r["dataset"], r["feature"]): np.unique(r["cuts"]) for r in counts.groupBy("dataset", "feature").agg(cuts.alias("cuts")).collect()}

    def place(dataset: pd.Series, feature: pd.Series, value: pd.Series) -> pd.Series:
        out = np.zeros(len(value), np.int32)
        for key, at in value.groupby([dataset, feature]).indices.items():
            out[at] = np.searchsorted(edges[key], value.to_numpy()[at], "right")
        return pd.Series(out)

    return counts.withColumn("range", F.pandas_udf(place, "int")("dataset", "feature", "value"))


def _around(low: np.ndarray, high: np.ndarray, n: np.ndarray, q: float) -> tuple[np.ndarray, int, float]:
    """The ranges (from ``low`` to ``high``, with ``n`` values each) that can hold a quantile, how
    many values certainly lie below all that matter, and the quantile's position among all."""
    position = q * (n.sum() - 1)
    up, down = np.argsort(high, kind="stable"), np.argsort(low, kind="stable")
    most = high[up][np.searchsorted(np.cumsum(n[up]), math.ceil(position), "right")]
    least = low[down][np.searchsorted(np.cumsum(n[down]), math.floor(position), "right")]
    # At most floor(position) values lie in ranges that start lower, so the quantile is no lower than this.
    return np.flatnonzero((high >= least) & (low <= most) & (n > 0)), int(n[high < least].sum()), position


def _selected(counts: DataFrame, wanted: list[tuple]) -> dict[tuple, float]:
    """Exact quantiles by (dataset, feature, month, name), read from the ranges that can hold them."""
    spark = counts.sparkSession
    targets = spark.createDataFrame(wanted, "dataset string, feature string, until date, name string, range int, centre double, below long, position double")
    x = F.coalesce(F.abs(F.col("value") - F.col("centre")), F.col("value"))
    group = ["dataset", "feature", "until", "name", "below", "position"]
    held = (counts.join(F.broadcast(targets), ["dataset", "feature", "range"]).where("month < until")
            .groupBy(*group, x.alias("x")).agg(F.sum("n").alias("n")))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*group).orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = held.withColumn("upto", upto)
    found = ranked.groupBy(*group).agg(*[F.min(F.when(F.col("upto") > f("position"), F.col("x"))).alias(name) for f, name in ((F.floor, "a"), (F.ceil, "b"))])
    return {(r["dataset"], r["feature"], r["until"], r["name"]): r["a"] + (r["b"] - r["a"]) * (r["position"] - math.floor(r["position"]))
            for r in found.collect()}


def _earlier_moments(months: pd.DataFrame) -> list[dict]:
    """Number, mean and standard deviation of all values before each month of one feature."""
    out, n, mean, squares = [], 0, 0.0, 0.0
    for r in months.sort_values("month").itertuples():
        out.append({"month": r.month, "n": n, "mean": mean, "sd": math.sqrt(squares / (n - 1)) if n > 1 else None})
        off, total = r.mean - mean, n + r.n
        squares += r.squares + off * off * n * r.n / total
        n, mean = total, mean + off * r.n / total
    return out[1:]


def threshold_backtest(t: Tables) -> DataFrame:
    """Per dataset, feature, strategy and month: bounds fitted on all values from before
    the month, and how many of the month's values they flag.

    A month needs a value of its own and an earlier one. Each feature is cut into ranges,
    and the number of values per range and month shows which few ranges hold a month's
    quantiles; only their values are looked at once for every later month. So the cost
    grows with the rows, hardly with the months.
    """
    frames = {name: df.where("created_at is not null").withColumn("month", F.to_date(F.date_format("created_at", "yyyy-MM-01")))
              for name, df in stage_frames(t, SCORED_TABLES, since=None).items()}
    rules = [r for r in TABLE_RULES if r.dataset in frames]
    values = stack(frames, rules, keep=["month"]).where("value is not null")
    counts = settled(_ranged(settled(values.groupBy(*KEYS, "value").agg(F.count("*").alias("n")))))
    moments = values.groupBy(*KEYS).agg(F.count("*").alias("n"), F.avg("value").alias("mean"),
                                        (F.var_pop("value") * F.count("*")).alias("squares"))
    # One row per feature, month and range: their number doesn't depend on the rows.
    ranges = counts.groupBy(*KEYS, "range").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    size = {key: part for key, part in pd.DataFrame([r.asDict() for r in ranges.collect()], columns=[*KEYS, "range", "n", "low", "high"])
            .groupby(["dataset", "feature"])}
    stats = {(*key, r["month"]): r for key, part in pd.DataFrame([r.asDict() for r in moments.collect()], columns=[*KEYS, "n", "mean", "squares"])
             .groupby(["dataset", "feature"]) for r in _earlier_moments(part)}

    def wanted(names: dict[str, float], centred: bool) -> list[tuple]:
        out = []
        for (dataset, feature, month), s in stats.items():
            part = size[dataset, feature]
            held = part[part["month"] < month].groupby("range").agg({"n": "sum", "low": "min", "high": "max"})
            low, high, centre = held["low"].to_numpy(), held["high"].to_numpy(), s["median"] if centred else None
            if centred:
                low, high = np.maximum(np.maximum(low - centre, centre - high), 0), np.maximum(np.abs(low - centre), np.abs(high - centre))
            for name, q in names.items():
                near, below, position = _around(low, high, held["n"].to_numpy(), q)
                out += [(dataset, feature, month, name, int(r), centre, below, float(position)) for r in held.index[near]]
        return out

    for names, centred in ((QUANTILES, False), ({"mad": 0.5}, True)):
        for (*key, name), x in (_selected(counts, wanted(names, centred)) if stats else {}).items():
            stats[tuple(key)][name] = x
    rows = []
    for (dataset, feature, month), s in stats.items():
        for rule in rules:
            if (rule.dataset, rule.feature) == (dataset, feature):
                b = bound_for(rule, s)
                rows.append((b.dataset, b.feature, b.strategy, month, b.lower, b.upper, s["n"]))
    bounds = t.spark.createDataFrame(rows, "dataset string, feature string, strategy string, month date, "
                                           "lower_bound double, upper_bound double, fitted_values bigint")
    outside = (F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))
    return (counts.join(F.broadcast(bounds), KEYS)
            .groupBy(*bounds.columns).agg(F.sum("n").alias("scored_values"), F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("flagged_values"))
            .withColumn("flagged_share", F.col("flagged_values") / F.col("scored_values")))
