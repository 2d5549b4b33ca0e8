"""Distance of a row from the centre of its table, over several measures at once.

The Mahalanobis distance weighs each measure by its spread and takes out what
measures have in common, so it finds rows whose values are ordinary one by one
but not together. One aggregation gives means and covariances; the distance is
then a projection with these few numbers as literals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A measure is left out if earlier ones explain all but this share of its variance.
UNEXPLAINED = 1e-9


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable exceeds with probability ``1 - p``; 0 for no degrees."""
    def above(x: float) -> float:
        half = x / 2
        total, k = (math.erfc(math.sqrt(half)), 1) if degrees % 2 else (math.exp(-half), 2)
        while k < degrees:
            total += math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
            k += 2
        return total

    low, high = 0.0, 100.0 + 10.0 * degrees if degrees else 0.0
    for _ in range(100 if degrees else 0):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - p else (low, middle)
    return high


def whitening(covariance: np.ndarray, varies: Sequence[bool]) -> np.ndarray:
    """Rows of weights that turn centred measures into uncorrelated ones of variance 1.

    Constant measures and those that earlier ones determine get no row.
    """
    spread = np.sqrt(np.diag(covariance))
    used: list[int] = []
    factor = np.zeros((0, 0))
    for j in np.flatnonzero(varies):
        shared = np.linalg.solve(factor, covariance[j, used] / (spread[j] * spread[used])) if used else np.zeros(0)
        left = 1 - shared @ shared
        if left >= UNEXPLAINED:
            factor = np.block([[factor, np.zeros((len(used), 1))], [shared[None, :], np.array([[math.sqrt(left)]])]])
            used.append(int(j))
    weights = np.zeros((len(used), len(covariance)))
    if used:
        weights[:, used] = np.linalg.inv(factor) / spread[used]
    return weights


def distances(frames: Mapping[str, DataFrame], features: Mapping[str, Sequence[str]], p: float = 0.999) -> DataFrame:
    """One row per row of each frame whose features all have a value: ``dataset``,
    ``measures`` (the features in order), ``distance`` and ``outlier``.

    An outlier's squared distance is above the chi-square quantile ``p`` of the
    measures used. Without any that varies, the distance is 0. NaN counts as missing.
    """
    rows = {name: df.dropna(subset=list(features[name]))
            .select(F.array(*[F.col(f).cast("double") for f in features[name]]).alias("measures"))
            for name, df in frames.items()}
    moments = []
    for name, df in rows.items():
        x = [F.get("measures", F.lit(i)) for i in range(len(features[name]))]
        moments.append(df.agg(F.lit(name).alias("dataset"), F.array(*[F.avg(v) for v in x]).alias("mean"),
                              F.array(*[F.min(v) < F.max(v) for v in x]).alias("varies"),
                              F.array(*[F.covar_samp(a, b) for i, a in enumerate(x) for b in x[:i + 1]]).alias("covariance")))
    parts = []
    for m in reduce(DataFrame.unionByName, moments).collect():
        n = len(m["mean"])
        covariance = np.zeros((n, n))
        covariance[np.tril_indices(n)] = np.array(m["covariance"], float)
        covariance += np.tril(covariance, -1).T
        weights = whitening(covariance, [bool(v) for v in m["varies"]])
        squared = F.lit(0.0)
        for row in weights.tolist():
            part = [(F.get("measures", F.lit(i)) - m["mean"][i]) * w for i, w in enumerate(row) if w]
            squared = squared + F.pow(reduce(lambda a, b: a + b, part), F.lit(2.0))
        parts.append(rows[m["dataset"]].select(
            F.lit(m["dataset"]).alias("dataset"), "measures", F.sqrt(squared).alias("distance"),
            (squared > chi_square_quantile(p, len(weights))).alias("outlier")))
    return reduce(DataFrame.unionByName, parts)
