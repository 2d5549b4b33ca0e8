"""Exact and approximate quantiles of many groups at once.

``exact_quantiles`` gives the linearly interpolated quantiles of each group
(numpy's default, DuckDB's ``quantile_cont``) without gathering a group's
values in one task. Spark's ``percentile`` keeps a map of every distinct value
of a group in the task that finishes the group; for a large, high-cardinality
group that map is unbounded. Instead:

1. One pass builds a bounded-error sketch per group (``percentile_approx``)
   and the group's size ``n``. The sketch is probed a little below and a
   little above each wanted quantile, at several widths.
2. Per group, the narrowest probe pair that is still wide enough for ``n``
   gives a value band ``[lo, hi]`` that must contain the order statistics the
   interpolation needs. A band that still holds very many values is narrowed
   again by a sketch of those values alone, so that no task sorts more than a
   fixed number of them, however large the group is.
3. A last pass counts each group's values below ``lo`` and keeps only the
   distinct values inside the band with their counts; a running count over
   them gives the wanted order statistics by rank. A value repeated many times
   is a single (value, count) pair.
4. If a band misses its order statistics (the sketch's guarantee failed), that
   group alone is recomputed with Spark's exact ``percentile``.

Only the per-group results (a handful of numbers per group) reach the driver,
so the operator is meant for a bounded number of groups, such as the features
of a rule set or the columns of a set of tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Half-widths of the sketch probes, in rank as a share of n; the widest (1.0)
# means the whole group (min to max) and serves groups too small to narrow.
_WIDTHS = (1.0, 0.05, 0.01, 1e-3, 1e-4)
# A probe is used only when it spans at least this many ranks on each side.
_MIN_RANKS = 8.0
# A band of more values than this is narrowed again before its values are sorted.
BAND_VALUES = 2_000_000
# Steps between the probes that narrow a band again; each must span several values.
_STEPS = 1000


def _probe_widths(accuracy: int) -> list[float]:
    floor = 3.0 / accuracy
    widths = [w for w in _WIDTHS if w >= floor]
    if widths[-1] > floor:
        widths.append(floor)
    return widths


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    accuracy: int = 10_000, extra: Sequence = ()) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``keys``.

    NULL values are skipped. Returns one row per group that has a value, with
    the keys, ``n`` (values counted) and one double column per probability.
    ``extra`` are further aggregate columns over ``_v`` (the value as a double)
    computed in the same first pass and returned after the quantiles.
    """
    spark = long.sparkSession
    keys = list(keys)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    widths = _probe_widths(accuracy)

    v = long.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    v = v.where(F.col("_v").isNotNull() & ~F.isnan("_v"))

    probe_list: list[float] = []
    for p in probs:
        for w in widths:
            probe_list += [max(0.0, p - w), min(1.0, p + w)]
    stats = v.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", probe_list, accuracy).alias("_sk"), *extra)
    extra_names = [c for c in stats.columns if c not in (*keys, "n", "_sk")]
    stats = stats.persist()

    band_bounds = []
    for i in range(len(probs)):
        lo, hi = _choose_band(i, widths)
        band_bounds += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]

    # One row per group, and groups are features: sent to the values, which then stay where they are.
    targets = _narrowed(v, stats.select(*keys, "n", *band_bounds), keys, probs, widths, accuracy)
    # Each value is tagged, per wanted quantile, as below its band (-1), in it
    # (0) or above it (1). Values outside the band collapse map-side into one
    # count; inside the band only distinct values and their counts travel, so
    # a value repeated across a third of the rows is one row, not a list.
    tagged = v.join(F.broadcast(targets), on=keys, how="inner").select(
        *keys, "_v", F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"),
                     F.when(F.col("_v") < F.col(f"_lo{i}"), -1)
                     .when(F.col("_v") > F.col(f"_hi{i}"), 1).otherwise(0).alias("side"))
            for i in range(len(probs))])).alias("_t"))
    counted = (tagged.select(*keys, F.col("_t.i").alias("i"), F.col("_t.side").alias("side"),
                             F.when(F.col("_t.side") == 0, F.col("_v")).alias("bv"))
               .groupBy(*keys, "i", "side", "bv").agg(F.count(F.lit(1)).alias("c")))
    # One window per (group, quantile): rows ordered below-band, band values
    # ascending, above-band, so the running count is each value's rank.
    order = Window.partitionBy(*keys, "i").orderBy("side", "bv")
    whole = Window.partitionBy(*keys, "i")
    pos = F.lit(None).cast("double")
    for i, p in enumerate(probs):
        pos = F.when(F.col("i") == i, F.lit(float(p))).otherwise(pos)
    ranked = (counted
              .withColumn("cum", F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("c").over(whole))
              .withColumn("pos", pos * (F.col("n") - 1)))
    k0, k1 = F.floor("pos"), F.ceil("pos")

    def holds(k):
        return (F.col("side") == 0) & (F.col("cum") - F.col("c") <= k) & (k < F.col("cum"))

    per_prob = ranked.groupBy(*keys, "i").agg(
        F.first("n").alias("n"), F.first("pos").alias("pos"),
        F.min(F.when(holds(k0), F.col("bv"))).alias("x0"),
        F.min(F.when(holds(k1), F.col("bv"))).alias("x1"))
    value = F.col("x0") + (F.col("x1") - F.col("x0")) * (F.col("pos") - F.floor("pos"))
    ok = F.col("x0").isNotNull() & F.col("x1").isNotNull()
    per_prob = per_prob.select(*keys, "i", "n", value.alias("q"), ok.alias("ok"))

    try:
        # A handful of numbers per group and quantile; assembled per group here.
        found: dict[tuple, dict] = {}
        for r in per_prob.collect():
            entry = found.setdefault(tuple(r[k] for k in keys), {"n": r["n"], "q": {}, "ok": True})
            entry["q"][r["i"]] = r["q"]
            entry["ok"] = entry["ok"] and bool(r["ok"])
        sizes = stats.select(*keys, "n", *extra_names).collect()
        extra_fields = [stats.schema[e] for e in extra_names]
    finally:
        stats.unpersist()
    rows = []
    extras = {}
    for r in sizes:
        key = tuple(r[k] for k in keys)
        extras[key] = tuple(r[e] for e in extra_names)
        entry = found.get(key)
        good = entry is not None and entry["ok"] and len(entry["q"]) == len(probs)
        qs = tuple(entry["q"].get(i) for i in range(len(probs))) if good else (None,) * len(probs)
        rows.append({**{k: r[k] for k in keys}, "n": r["n"], **dict(zip(names, qs)), "_ok": good})
    good = [r for r in rows if r["_ok"]]
    failed = [r for r in rows if not r["_ok"]]
    schema = T.StructType(
        [long.schema[k] for k in keys]
        + [T.StructField("n", T.LongType())]
        + [T.StructField(nm, T.DoubleType()) for nm in names] + extra_fields)
    out_rows = [tuple(r[k] for k in keys) + (r["n"],) + tuple(r[nm] for nm in names)
                for r in good]
    if failed:
        out_rows += _exact_fallback(spark, v, keys, probs, names, failed, long)
    if extra_names:
        out_rows = [row + extras.get(row[:len(keys)], (None,) * len(extra_names)) for row in out_rows]
    return spark.createDataFrame(out_rows, schema)


def _choose_band(i: int, widths: list[float]):
    """Band bounds for probability ``i``: the narrowest probe spanning enough ranks."""
    base = i * len(widths) * 2
    lo = F.col("_sk")[base]
    hi = F.col("_sk")[base + 1]
    # widths[0] is the whole group; each narrower probe replaces it when wide enough.
    for j in range(1, len(widths)):
        wide_enough = F.col("n") * F.lit(widths[j]) >= F.lit(_MIN_RANKS)
        lo = F.when(wide_enough, F.col("_sk")[base + 2 * j]).otherwise(lo)
        hi = F.when(wide_enough, F.col("_sk")[base + 2 * j + 1]).otherwise(hi)
    return lo, hi


def _narrowed(v: DataFrame, targets: DataFrame, keys: list[str], probs: Sequence[float],
              widths: list[float], accuracy: int) -> DataFrame:
    """``targets`` with every band narrowed until it holds at most ``BAND_VALUES`` values,
    or values that are all equal.

    Each round reads the values once and keeps a few thousandths of each wide band.
    """
    groups = [r.asDict() for r in targets.collect()]
    wide = []
    for number, g in enumerate(groups):
        held = 2 * g["n"] * min((w for w in widths if g["n"] * w >= _MIN_RANKS), default=0.5)
        wide += [(number, i) for i in range(len(probs)) if held > BAND_VALUES]
    if not wide:
        return targets
    spark = v.sparkSession
    schema = T.StructType([targets.schema[k] for k in keys] + [
        T.StructField("number", T.IntegerType()), T.StructField("i", T.IntegerType()),
        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])
    inside = F.when(F.col("_v").between(F.col("lo"), F.col("hi")), F.col("_v"))
    while wide:
        bands = spark.createDataFrame([(*(groups[g][k] for k in keys), g, i, groups[g][f"_lo{i}"], groups[g][f"_hi{i}"])
                                       for g, i in wide], schema)
        found = (v.join(F.broadcast(bands), keys).groupBy("number", "i")
                 .agg(F.count_if(F.col("_v") < F.col("lo")).alias("below"), F.count(inside).alias("held"),
                      F.percentile_approx(inside, [s / _STEPS for s in range(_STEPS + 1)],
                                          max(accuracy, 10 * _STEPS)).alias("at")))
        wide = []
        for r in found.collect():
            group, low, high = groups[r["number"]], f"_lo{r['i']}", f"_hi{r['i']}"
            rank = probs[r["i"]] * (group["n"] - 1) - r["below"]
            if r["held"] <= BAND_VALUES or not 0 <= rank <= r["held"] - 1:
                continue
            # The sketch's error is far below one step; two on each side are safe.
            step = int(rank / r["held"] * _STEPS)
            band = r["at"][max(step - 2, 0)], r["at"][min(step + 3, _STEPS)]
            if band != (group[low], group[high]):
                group[low], group[high] = band
                if band[0] < band[1]:
                    wide.append((r["number"], r["i"]))
    return spark.createDataFrame([tuple(g[c] for c in targets.columns) for g in groups], targets.schema)


def _exact_fallback(spark: SparkSession, v: DataFrame, keys, probs, names, failed, long):
    key_schema = T.StructType([long.schema[k] for k in keys])
    failed_keys = spark.createDataFrame([tuple(r[k] for k in keys) for r in failed], key_schema)
    exact = (v.join(F.broadcast(failed_keys), on=keys, how="left_semi")
             .groupBy(*keys)
             .agg(F.count("_v").alias("n"),
                  F.percentile("_v", [float(p) for p in probs]).alias("_q")))
    out = []
    for r in exact.collect():
        out.append(tuple(r[k] for k in keys) + (r["n"],) + tuple(r["_q"]))
    return out


def approx_quantiles(long: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a bounded-error sketch (rank error at most ``n / accuracy``).

    One pass, no band: for very large, high-cardinality columns where a rank
    within 1% (``accuracy`` 100) or better is enough.
    """
    keys = list(keys)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    v = long.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    v = v.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    agg = v.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
