"""Outlier bounds: IQR, median absolute deviation and z-score, fitted per feature.

A rule names a dataset, a feature, a strategy and its multiplier ``k``:

- ``iqr``: ``q1 - k*(q3 - q1)`` and ``q3 + k*(q3 - q1)``;
- ``mad``: ``median -/+ k*m`` with ``m`` the median of ``|x - median|`` (unscaled);
- ``z_score``: ``mean -/+ k*sd`` with the sample standard deviation.

Quartiles are linearly interpolated. NULL and NaN values are dropped, repeated
rows count, and nothing is grouped below the feature. With ``non_negative`` a
lower bound below zero (or missing) becomes 0.

All features of all datasets are fitted together: the inputs are stacked into
one long frame ``(dataset, feature, value)`` so each pass over the data serves
every rule.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.operators.quantiles import approx_quantiles, exact_quantiles

STRATEGIES = ("iqr", "mad", "z_score")
VERSION = "1.0.0"

THRESHOLD_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("multiplier", T.DoubleType()),
    T.StructField("is_non_negative", T.BooleanType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("generated_at", T.TimestampNTZType()),
    T.StructField("version", T.StringType()),
])


@dataclass(frozen=True)
class Rule:
    """One fitted bound pair: a strategy with its multiplier on one feature."""

    dataset: str
    feature: str
    strategy: str
    multiplier: float
    non_negative: bool = True

    def __post_init__(self):
        if self.strategy not in STRATEGIES:
            raise ValueError(f"unknown strategy {self.strategy!r}; expected one of {STRATEGIES}")


@dataclass(frozen=True)
class Bound:
    """A fitted rule: the rule plus its bounds (either may be None)."""

    dataset: str
    feature: str
    strategy: str
    multiplier: float
    non_negative: bool
    lower: float | None
    upper: float | None


def dedupe(rules: Iterable[Rule]) -> list[Rule]:
    """Drop repeated (dataset, feature, strategy) rules, keeping the first."""
    seen, out = set(), []
    for r in rules:
        key = (r.dataset, r.feature, r.strategy)
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def rules_to_json(rules: Iterable[Rule]) -> str:
    return json.dumps([asdict(r) for r in rules], indent=1)


def to_long(df: DataFrame, dataset: str, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Stack ``features`` of ``df`` into ``(dataset, feature, value)`` rows, NaN as NULL;
    the columns ``keep`` come along."""
    cols = [F.nanvl(F.col(f"`{f}`").cast("double"), F.lit(None).cast("double")).alias(f)
            for f in features]
    wide = df.select(*keep, *cols)
    long = wide.unpivot(list(keep), list(features), "feature", "value")
    return long.select(F.lit(dataset).alias("dataset"), "feature", "value", *keep)


def stack(frames: Mapping[str, DataFrame], rules: Sequence[Rule], keep: Sequence[str] = ()) -> DataFrame:
    """The long frame of every (dataset, feature) the rules need."""
    parts = []
    for dataset, df in frames.items():
        feats = list(dict.fromkeys(r.feature for r in rules if r.dataset == dataset))
        if feats:
            parts.append(to_long(df, dataset, feats, keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit(frames: Mapping[str, DataFrame], rules: Sequence[Rule], approximate: bool = False,
        accuracy: int | None = None, persist: bool = False) -> list[Bound]:
    """Fit every rule on its dataset's frame. Returns the fitted bounds.

    With ``persist`` the stacked values are kept (memory, then disk) for the
    quantile passes; worth it when the frames are joins, not for plain scans,
    whose columns Parquet rereads cheaply.
    """
    rules = dedupe(rules)
    # Rules of absent datasets or features are skipped.
    rules = [r for r in rules if r.dataset in frames and r.feature in frames[r.dataset].columns]
    if not rules:
        return []
    long = stack(frames, rules).where(F.col("value").isNotNull())
    if not persist:
        return _fit_long(long, rules, approximate, accuracy)
    long = long.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_long(long, rules, approximate, accuracy)
    finally:
        long.unpersist()


def _fit_long(long: DataFrame, rules: Sequence[Rule], approximate: bool,
              accuracy: int | None) -> list[Bound]:
    keys = ["dataset", "feature"]
    need_quart = any(r.strategy in ("iqr", "mad") for r in rules)
    need_mad = any(r.strategy == "mad" for r in rules)
    need_moments = any(r.strategy == "z_score" for r in rules)

    quantile = approx_quantiles if approximate else exact_quantiles
    acc = {"accuracy": accuracy} if accuracy else {}
    if approximate and not accuracy:
        acc = {"accuracy": 10_000}

    stats: dict[tuple[str, str], dict] = {}
    moments = [F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("sd")]
    if need_quart:
        if approximate:
            q = quantile(long, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], **acc)
        else:
            q = quantile(long, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], **acc,
                         extra=moments if need_moments else ())
        for r in q.collect():
            entry = stats.setdefault((r["dataset"], r["feature"]), {})
            entry.update(q1=r["q1"], median=r["median"], q3=r["q3"])
            if need_moments and not approximate:
                entry.update(mean=r["mean"], sd=r["sd"])
        if need_mad and stats:
            spark = long.sparkSession
            med = spark.createDataFrame(
                [(k[0], k[1], s["median"]) for k, s in stats.items()],
                "dataset string, feature string, median double")
            dev = (long.join(F.broadcast(med), on=keys)
                   .select(*keys, F.abs(F.col("value") - F.col("median")).alias("dev")))
            for r in quantile(dev, keys, "dev", [0.5], ["mad"], **acc).collect():
                stats[(r["dataset"], r["feature"])]["mad"] = r["mad"]
    if need_moments and (approximate or not need_quart):
        mom = long.groupBy(*keys).agg(F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("sd"))
        for r in mom.collect():
            stats.setdefault((r["dataset"], r["feature"]), {}).update(mean=r["mean"], sd=r["sd"])

    return [bound_for(r, stats.get((r.dataset, r.feature), {})) for r in rules]


def bound_for(rule: Rule, s: Mapping[str, float | None]) -> Bound:
    """Bounds of one rule from its feature's statistics (empty mapping: no values)."""
    k = rule.multiplier
    lo = hi = None
    if rule.strategy == "iqr" and s.get("q1") is not None:
        spread = s["q3"] - s["q1"]
        lo, hi = s["q1"] - k * spread, s["q3"] + k * spread
    elif rule.strategy == "mad" and s.get("median") is not None and s.get("mad") is not None:
        lo, hi = s["median"] - k * s["mad"], s["median"] + k * s["mad"]
    elif rule.strategy == "z_score" and s.get("mean") is not None and s.get("sd") is not None:
        lo, hi = s["mean"] - k * s["sd"], s["mean"] + k * s["sd"]
    if rule.non_negative and (lo is None or lo < 0):
        lo = 0.0
    return Bound(rule.dataset, rule.feature, rule.strategy, float(k), rule.non_negative, lo, hi)


def bounds_frame(spark: SparkSession, bounds: Sequence[Bound],
                 generated_at: _dt.datetime | None = None, version: str = VERSION) -> DataFrame:
    """The thresholds table: one row per (dataset, feature, strategy)."""
    when = generated_at or now()
    rows = [(b.dataset, b.feature, b.strategy, b.multiplier, b.non_negative, b.lower, b.upper,
             when, version) for b in bounds]
    return spark.createDataFrame(rows, THRESHOLD_SCHEMA)


def bounds_from_frame(df: DataFrame, dataset: str | None = None) -> list[Bound]:
    """Load fitted bounds from a thresholds table (small; collected to the driver)."""
    if dataset is not None:
        df = df.where(F.col("dataset") == dataset)
    return [Bound(r["dataset"], r["feature"], r["strategy"], r["multiplier"],
                  r["is_non_negative"], r["lower_bound"], r["upper_bound"])
            for r in df.collect()]


def now() -> _dt.datetime:
    """The run time, zone-less UTC to the microsecond."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
