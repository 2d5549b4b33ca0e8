"""Elliptic envelope: distances from the half of the rows that lie closest together.

Outliers widen an ordinary covariance and so hide in it. Here the mean and covariance
come from a core of rows alone. Starting from the rows nearest the medians, the core is
replaced by the rows nearest its own centre, by Mahalanobis distance, until it stays the
same; each step makes the covariance's determinant smaller or leaves it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.bounds import to_long
from lotwise.operators.quantiles import exact_quantiles
from lotwise.session import settled

SINGULAR = 1e-12


def _squared(measures: list[str], centre: np.ndarray, inverse: np.ndarray) -> Column:
    """Squared distance from ``centre``, as a sum of squares."""
    weights = np.linalg.cholesky(inverse).T
    total = F.lit(0.0)
    for row in weights.tolist():
        part = F.lit(0.0)
        for m, c, w in zip(measures, centre.tolist(), row):
            part = part + (F.col(m) - c) * w
        total = total + part * part
    return total


def _quantile(df: DataFrame, value: str, p: float) -> float:
    return exact_quantiles(df.select(F.lit(0).alias("all"), value), ["all"], value, [p]).first()["q0"]


def _smallest(rows: DataFrame, n: int, count: int) -> Column:
    """The ``count`` of ``n`` rows with the smallest ``d``; of equal ones at the limit those with the smallest ``_row``."""
    if count == n:
        return F.lit(True)
    # Half-way between the ranks of the last row inside and the first one outside.
    limit = _quantile(rows, "d", (count - 0.5) / (n - 1))
    inside, level = rows.agg(F.count_if(F.col("d") < limit), F.count_if(F.col("d") == limit)).first()
    if not level:
        return F.col("d") < limit
    tied = rows.where(F.col("d") == limit)
    last = _quantile(tied, "_row", (count - inside - 0.5) / (level - 1)) if count - inside < level else float("inf")
    return (F.col("d") < limit) | ((F.col("d") == limit) & (F.col("_row") < last))


def _moments(rows: DataFrame, measures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample covariance of ``rows``."""
    pairs = [(i, j) for i in range(len(measures)) for j in range(i + 1)]
    found = rows.agg(*[F.avg(m) for m in measures], *[F.covar_samp(measures[i], measures[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(measures), len(measures)))
    for (i, j), value in zip(pairs, found[len(measures):]):
        covariance[i, j] = covariance[j, i] = np.nan if value is None else value
    return np.array(found[:len(measures)], float), covariance


def _is_singular(covariance: np.ndarray) -> bool:
    spread = np.sqrt(np.diag(covariance))
    if not np.isfinite(covariance).all() or (spread == 0).any():
        return True
    return np.linalg.eigvalsh(covariance / np.outer(spread, spread))[0] < SINGULAR


def with_envelope(df: DataFrame, measures: list[str], quantile: float = 0.99, steps: int = 100) -> DataFrame:
    """``df`` with ``core``, ``distance`` from the core's mean and ``outlier``, which marks
    distances above their own ``quantile``.

    The core has half of the rows, rounded up for the number of measures. All three are
    null if a measure is missing, ``distance`` and ``outlier`` also if the core's covariance is
    singular. ``steps`` bounds the search; it usually settles within twenty.
    """
    rows = settled(df.withColumn("_row", F.monotonically_increasing_id()))
    numbers = [f"_{m}" for m in measures]
    held = settled(rows.dropna(subset=measures).select("_row", *[F.col(m).cast("double").alias(f"_{m}") for m in measures]))
    n = held.count()
    count = min(n, (n + len(measures) + 1) // 2)
    empty = rows.select(*df.columns, F.lit(None).cast("boolean").alias("core"), F.lit(None).cast("double").alias("distance"),
                        F.lit(None).cast("boolean").alias("outlier"))
    if not n:
        return empty
    medians = {r["feature"]: r["q0"] for r in exact_quantiles(to_long(held, "", numbers), ["feature"], "value", [0.5]).collect()}
    gaps = held.select(*[F.abs(F.col(m) - medians[m]).alias(m) for m in numbers])
    spread = {r["feature"]: r["q0"] for r in exact_quantiles(to_long(gaps, "", numbers), ["feature"], "value", [0.5]).collect()}
    centre, inverse = np.array([medians[m] for m in numbers]), np.diag([1 / (spread[m] or 1.0) ** 2 for m in numbers])
    before = np.inf
    for _ in range(steps):
        placed = held.withColumn("d", _squared(numbers, centre, inverse))
        core = _smallest(placed, n, count)
        centre, covariance = _moments(placed.where(core), numbers)
        singular = _is_singular(covariance)
        size = 0.0 if singular else np.linalg.slogdet(covariance)[1]
        if singular or size >= before - 1e-12:
            break
        before, inverse = size, np.linalg.inv(covariance)
    if singular:
        marked = placed.select("_row", core.alias("core"), F.lit(None).cast("double").alias("distance"), F.lit(None).cast("boolean").alias("outlier"))
    else:
        distance = placed.select("_row", core.alias("core"), F.sqrt(_squared(numbers, centre, np.linalg.inv(covariance))).alias("distance"))
        marked = distance.withColumn("outlier", F.col("distance") > _quantile(distance, "distance", quantile))
    return rows.join(marked, "_row", "left").select(*df.columns, "core", "distance", "outlier")
