"""Scoring rows against fitted bounds.

Bounds are few (one pair per rule), so they are loaded to the driver once and
enter the plan as literals: scoring is then a single projection with no join
and no shuffle, and runs unchanged on a streaming DataFrame.

A value is flagged by a strategy when it lies strictly outside the bounds; a
missing value or a missing bound never flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.remarks import PLAIN_ABOVE, VERY_ABOVE, feature_noun
from lotwise.operators.bounds import Bound


def _lit(x: float | None) -> Column:
    return F.lit(x).cast("double")


def _value(feature: str) -> Column:
    return F.nanvl(F.col(f"`{feature}`").cast("double"), F.lit(None).cast("double"))


def flag(x: Column, lower: float | None, upper: float | None) -> Column:
    """``x < lower or x > upper``, false when ``x`` or a bound is missing."""
    return F.coalesce((x < _lit(lower)) | (x > _lit(upper)), F.lit(False))


def _by_feature(bounds: Sequence[Bound], features: Sequence[str] | None) -> dict[str, list[Bound]]:
    order = {"iqr": 0, "mad": 1, "z_score": 2}
    out: dict[str, list[Bound]] = {}
    for b in sorted(bounds, key=lambda b: order.get(b.strategy, 9)):
        out.setdefault(b.feature, []).append(b)
    if features is not None:
        out = {f: out[f] for f in features if f in out}
    return out


def score_columns(df: DataFrame, bounds: Sequence[Bound], keep: Sequence[str],
                  features: Sequence[str] | None = None, prefix_feature: bool = True) -> DataFrame:
    """Per-strategy flags for each feature.

    Output: the ``keep`` columns, then for each feature its value and, per
    strategy, ``{f}_{s}_lower_bound``, ``{f}_{s}_upper_bound``, ``{f}_{s}_anomaly``
    (without the ``{f}_`` prefix when ``prefix_feature`` is false). Features
    the frame lacks are skipped.
    """
    cols: list[Column] = [F.col(f"`{k}`") for k in keep]
    for feature, fb in _by_feature(bounds, features).items():
        if feature not in df.columns:
            continue
        x = _value(feature)
        if feature not in keep:
            cols.append(F.col(f"`{feature}`"))
        pre = f"{feature}_" if prefix_feature else ""
        for b in fb:
            cols += [_lit(b.lower).alias(f"{pre}{b.strategy}_lower_bound"),
                     _lit(b.upper).alias(f"{pre}{b.strategy}_upper_bound"),
                     flag(x, b.lower, b.upper).alias(f"{pre}{b.strategy}_anomaly")]
    return df.select(*cols)


def _deviation_pct(x: Column, bound: float | None) -> Column:
    """Percent by which ``x`` lies beyond ``bound``; NULL for a bound of 0."""
    if bound is None or bound == 0:
        return F.lit(None).cast("double")
    return F.abs((x - _lit(bound)) / _lit(bound) * 100.0)


def _violation(x: Column, b: Bound) -> tuple[Column, Column]:
    """(deviation, label) of one strategy, both NULL when it does not fire."""
    noun = feature_noun(b.feature)
    below = (x < _lit(b.lower)) if b.lower is not None else F.lit(False)
    above = (x > _lit(b.upper)) if b.upper is not None else F.lit(False)

    def label(dev: Column, bound: float | None, very: str, plain: str, slight: str) -> Column:
        if bound == 0:
            return F.lit(f"{very} {noun}")
        return (F.when(dev > VERY_ABOVE, F.lit(f"{very} {noun}"))
                .when(dev > PLAIN_ABOVE, F.lit(f"{plain} {noun}"))
                .otherwise(F.lit(f"{slight} {noun}")))

    dev_lo = _deviation_pct(x, b.lower)
    dev_hi = _deviation_pct(x, b.upper)
    deviation = F.when(below, dev_lo).when(above, dev_hi)
    text = (F.when(below, label(dev_lo, b.lower, "very low", "low", "slightly low"))
            .when(above, label(dev_hi, b.upper, "very high", "high", "slightly high")))
    return deviation, text


def score_with_agreement(df: DataFrame, bounds: Sequence[Bound],
                  features: Sequence[str] | None = None) -> DataFrame:
    """All input columns, then nine columns per scored feature ``f``.

    Per strategy ``s``: ``{f}_{s}_lower_bound``, ``{f}_{s}_upper_bound``,
    ``{f}_{s}_anomaly``. Then ``{f}_final_anomaly`` (every strategy flags),
    ``{f}_deviation`` (the smallest percent beyond a violated non-zero bound
    when the final flag is set, NULL if there is none; 0.0 otherwise) and
    ``{f}_remarks`` (one label per firing strategy, distinct and sorted, joined
    by ``"; "``, or ``normal``). Features the frame lacks are skipped.
    """
    cols: list[Column] = [F.col(f"`{c}`") for c in df.columns]
    for feature, fb in _by_feature(bounds, features).items():
        if feature not in df.columns:
            continue
        x = _value(feature)
        flags, devs, labels = [], [], []
        for b in fb:
            f = flag(x, b.lower, b.upper)
            flags.append(f)
            cols += [_lit(b.lower).alias(f"{feature}_{b.strategy}_lower_bound"),
                     _lit(b.upper).alias(f"{feature}_{b.strategy}_upper_bound"),
                     f.alias(f"{feature}_{b.strategy}_anomaly")]
            dev, text = _violation(x, b)
            devs.append(dev)
            labels.append(F.when(f, text))
        final = flags[0]
        for f in flags[1:]:
            final = final & f
        smallest = devs[0] if len(devs) == 1 else F.least(*devs)
        found = F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
        cols += [final.alias(f"{feature}_final_anomaly"),
                 F.when(final, smallest).otherwise(F.lit(0.0)).alias(f"{feature}_deviation"),
                 F.when(F.size(found) > 0, F.array_join(found, "; "))
                 .otherwise(F.lit("normal")).alias(f"{feature}_remarks")]
    return df.select(*cols)


def violated_bound(x: Column, fb: Sequence[Bound]) -> Column:
    """The violated bound that gives the smallest deviation (the lower one when
    ``x`` is under it); NULL when no non-zero bound is violated."""
    pairs = []
    for b in fb:
        dev, _ = _violation(x, b)
        bound = F.when((x < _lit(b.lower)) if b.lower is not None else F.lit(False), _lit(b.lower)) \
            .when((x > _lit(b.upper)) if b.upper is not None else F.lit(False), _lit(b.upper))
        pairs.append(F.when(dev.isNotNull(), F.struct(dev.alias("d"), bound.alias("b"))))
    best = pairs[0] if len(pairs) == 1 else F.least(*pairs)
    return best["b"]


def score_long(df: DataFrame, bounds: Sequence[Bound], keep: Sequence[str],
               features: Sequence[str] | None = None) -> DataFrame:
    """The narrow form of :func:`score_columns`: one row per (input row,
    feature, strategy) with ``keep``, ``feature``, ``strategy``, ``value``,
    ``lower_bound``, ``upper_bound`` and ``anomaly``.

    Useful when many features would make the wide form very wide. The bounds
    (one row per rule) are broadcast; the rows are never shuffled.
    """
    spark = df.sparkSession
    by_feature = {f: fb for f, fb in _by_feature(bounds, features).items() if f in df.columns}
    if not by_feature:
        raise ValueError("no scored feature is present")
    feats = list(by_feature)
    wide = df.select(*[F.col(f"`{k}`") for k in keep],
                     *[_value(f).alias(f"_f{i}") for i, f in enumerate(feats)])
    long = wide.select(*[F.col(f"`{k}`") for k in keep], F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_f{i}").alias("value"))
        for i, f in enumerate(feats)])))
    rules = spark.createDataFrame(
        [(b.feature, b.strategy, b.lower, b.upper) for f in feats for b in by_feature[f]],
        "feature string, strategy string, lower_bound double, upper_bound double")
    joined = long.join(F.broadcast(rules), "feature")
    anomaly = F.coalesce((F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound")),
                         F.lit(False))
    return joined.select(*[F.col(f"`{k}`") for k in keep], "feature", "strategy", "value",
                         "lower_bound", "upper_bound", anomaly.alias("anomaly"))
