"""Table profiling: column summaries, feature profiles, correlations, distinct
counts and frequency tables.

Tables are profiled column by column through one long frame
``(table_name, column_name, value)``; each statistic is one grouped
aggregation over it, so a profile of many tables and columns costs a few passes
in total, and every pass is partially aggregated before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.operators.quantiles import approx_quantiles, exact_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def stack_columns(frames: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, column_name, value)`` for the given numeric columns, NaN as NULL."""
    parts = []
    for name, df in frames.items():
        # Columns the table lacks are skipped.
        cols = [c for c in columns.get(name, []) if c in df.columns]
        if not cols:
            continue
        wide = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias(c)
                           for c in cols])
        parts.append(wide.unpivot([], cols, "column_name", "value")
                     .select(F.lit(name).alias("table_name"), "column_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keys_frame(spark, frames, columns) -> DataFrame:
    rows = [(t, c) for t in frames for c in columns.get(t, [])]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def column_summaries(frames: Mapping[str, DataFrame], approximate: bool = False,
                     accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of every numeric column.

    A column without values gives count 0 and NULL elsewhere.
    """
    spark = next(iter(frames.values())).sparkSession
    columns = {t: numeric_columns(df) for t, df in frames.items()}
    long = stack_columns(frames, columns)
    keys = ["table_name", "column_name"]
    present = long.where(F.col("value").isNotNull())
    if approximate:
        moments = present.groupBy(*keys).agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max"))
        q = approx_quantiles(present, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                             accuracy=accuracy or 1_000)
        stats = moments.join(q.drop("n"), keys)
    else:
        stats = exact_quantiles(
            present, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
            extra=[F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
                   F.min("_v").alias("min"), F.max("_v").alias("max")]
        ).withColumnRenamed("n", "count")
    allkeys = _keys_frame(spark, frames, columns)
    out = allkeys.join(stats, keys, "left")
    return out.select(*keys, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "q1", "median", "q3", "max")


def feature_profiles(frames: Mapping[str, DataFrame], features: Mapping[str, Sequence[str]],
                     digits: int = 4) -> DataFrame:
    """Per (table, feature) with a value: table rows and columns, then count,
    mean, sd, median, min, max, quartiles, IQR, MAD, skewness, excess kurtosis
    and three bound pairs (only the IQR lower bound clamped at 0), rounded."""
    spark = next(iter(frames.values())).sparkSession
    long = stack_columns(frames, features)
    keys = ["table_name", "column_name"]
    present = long.where(F.col("value").isNotNull())
    q = exact_quantiles(
        present, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
        extra=[F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
               F.min("_v").alias("min"), F.max("_v").alias("max"),
               # Merged sums leave a constant column a tiny variance, so its equal ends decide.
               *[F.when(F.min("_v") < F.max("_v"), f("_v")).alias(f.__name__) for f in (F.skewness, F.kurtosis)]])
    moments = q.select(*keys, F.col("n").alias("count"), "mean", "std", "min", "max",
                       "skewness", "kurtosis")
    med = F.broadcast(q.select(*keys, "median"))
    dev = present.join(med, keys).select(*keys, F.abs(F.col("value") - F.col("median")).alias("d"))
    mad = exact_quantiles(dev, keys, "d", [0.5], ["mad"])
    sizes = spark.createDataFrame(
        [(t, df_cols) for t, df_cols in ((t, len(df.columns)) for t, df in frames.items())],
        "table_name string, column_count bigint")
    counts = None
    for t, df in frames.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    rows = {r["table_name"]: r["row_count"] for r in counts.collect()}
    rows_df = spark.createDataFrame(list(rows.items()), "table_name string, row_count bigint")
    stats = (moments.join(q.select(*keys, "q1", "median", "q3"), keys).join(mad.drop("n"), keys)
             .join(rows_df, "table_name").join(sizes, "table_name"))
    iqr = F.col("q3") - F.col("q1")

    def r(c):
        return F.round(c, digits)

    out = stats.select(
        "table_name", F.col("column_name").alias("feature"), "row_count", "column_count",
        "count", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
        r(F.col("median")).alias("median"), r(F.col("min")).alias("min"),
        r(F.col("max")).alias("max"), r(F.col("q1")).alias("q1"), r(F.col("q3")).alias("q3"),
        r(iqr).alias("iqr"), r(F.col("mad")).alias("mad"),
        r(F.col("skewness")).alias("skewness"), r(F.col("kurtosis")).alias("kurtosis"),
        r(F.greatest(F.col("q1") - 1.5 * iqr, F.lit(0.0))).alias("iqr_lower"),
        r(F.col("q3") + 1.5 * iqr).alias("iqr_upper"),
        r(F.col("mean") - 3 * F.col("std")).alias("z_lower"),
        r(F.col("mean") + 3 * F.col("std")).alias("z_upper"),
        r(F.col("median") - 3.5 * F.col("mad")).alias("mad_lower"),
        r(F.col("median") + 3.5 * F.col("mad")).alias("mad_upper"))
    return out


def correlations(frames: Mapping[str, DataFrame], features: Mapping[str, Sequence[str]]) -> DataFrame:
    """Pearson correlation of every ordered pair of a table's features (diagonal
    included), over rows where both are present; NULL with fewer than two such
    rows or where either is constant.

    Every row is turned into its pairs of values, so that a few small aggregates
    serve all tables at once.
    """
    parts = []
    for t, df in frames.items():
        feats = [f for f in features.get(t, []) if f in df.columns]
        x = {f: F.nanvl(F.col(f"`{f}`").cast("double"), F.lit(None).cast("double")) for f in feats}
        pairs = []
        for i, a in enumerate(feats):
            for b in feats[i:]:
                both = x[a].isNotNull() & x[b].isNotNull()
                pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.when(both, x[a]).alias("x"), F.when(both, x[b]).alias("y")))
        if pairs:
            parts.append(df.select(F.lit(t).alias("table_name"), F.inline(F.array(*pairs))))
    spread = F.stddev_samp("x") * F.stddev_samp("y")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = reduce(DataFrame.unionByName, parts).groupBy("table_name", "a", "b").agg(
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_samp("x", "y"), spread)))).alias("corr"),
        F.count("x").alias("pairs"))
    orders = F.array(F.struct(F.col("a").alias("feature_a"), F.col("b").alias("feature_b")),
                     F.struct(F.col("b").alias("feature_a"), F.col("a").alias("feature_b")))
    return found.select("table_name", F.inline(F.array_distinct(orders)), "corr", "pairs")


def distinct_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values, non-NULL values and rows of every column.

    Values are compared exactly (strings by their bytes, timestamps to the
    microsecond). They are stacked as text, which is one-to-one within a type, so
    that only narrow rows are aggregated, all tables together.
    """
    spark = next(iter(frames.values())).sparkSession
    parts, names = [], []
    for t, df in frames.items():
        texts = []
        for field in df.schema.fields:
            value = F.col(f"`{field.name}`")
            if field.dataType.typeName() in ("double", "float"):
                value = value + F.lit(0.0)  # -0.0 equals 0.0
            texts.append(value.cast("string").alias(field.name))
        parts.append(df.select(*texts).unpivot([], df.columns, "column_name", "value").withColumn("table_name", F.lit(t)))
        names += [(t, c) for c in df.columns]
    keys = ["table_name", "column_name"]
    counted = (reduce(DataFrame.unionByName, parts).groupBy(*keys, "value").agg(F.count("*").alias("n"))
               .groupBy(*keys).agg(F.count("value").alias("distinct_values"),
                                   F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
                                   F.sum("n").alias("rows")))
    # Columns of an empty table have a row too.
    return (spark.createDataFrame(names, "table_name string, column_name string").join(counted, keys, "left")
            .fillna(0, ["distinct_values", "non_null", "rows"]))


def value_frequencies(frames: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Frequency of each distinct non-NULL value of the chosen columns, most
    frequent first; share = frequency / non-NULL rows of the column."""
    parts = []
    for t, c in columns:
        col = F.col(f"`{c}`")
        vals = frames[t].where(col.isNotNull()).select(col.cast("string").alias("value"))
        parts.append(vals.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    freq = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    totals = freq.groupBy("table_name", "column_name").agg(F.sum("frequency").alias("_total"))
    return (freq.join(F.broadcast(totals), ["table_name", "column_name"])
            .select("table_name", "column_name", "value", "frequency",
                    (F.col("frequency") / F.col("_total")).alias("share"))
            .orderBy(F.col("frequency").desc(), F.col("value").asc(), "table_name", "column_name"))
