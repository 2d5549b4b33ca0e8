"""Splits points into boxes of similar numbers, for questions about what lies near them.

Boxes come from cutting a sample in half again and again, each time along the side
where it reaches furthest. Every point lives in one box and visits those that a ball
around it touches, so all points within a ball's radius meet it at home.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points that the boxes are cut from, at most; boxes hold equal shares of them.
SAMPLE = 100_000
# Distances are rounded, so a ball reaches a little further.
SLACK = 2e-9


def scaled(points: DataFrame, measures: list[str]) -> DataFrame:
    """``points`` with ``point``, its varying measures, each divided by its sample standard deviation."""
    spread = points.agg(*[F.struct((F.min(m) < F.max(m)).alias("varies"), F.stddev_samp(m).alias("sd")).alias(m) for m in measures]).first()
    varying = [F.col(m) / spread[m]["sd"] for m in measures if spread[m]["varies"]]
    return points.withColumn("point", F.array(*varying).cast("array<double>"))


def boxes(points: DataFrame, size: int) -> np.ndarray:
    """Lower and upper corners of boxes that hold about ``size`` points each; together they cover all space."""
    n = points.count()
    share = SAMPLE / max(n, 1)
    # About as many as wanted; each point is drawn or not by its own hash, so a repeated task draws the same.
    drawn = F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < int(share * (1 << 30))
    held = np.array([r["point"] for r in points.select("point").where(drawn).collect()], float)
    width = held.shape[1] if held.ndim == 2 else 0
    found: list[np.ndarray] = []
    open_ = [(held, np.array([np.full(width, -np.inf), np.full(width, np.inf)]))]
    least = max(20, size * min(share, 1))
    while open_:
        part, box = open_.pop()
        if len(part) > least and width:
            side = int(np.argmax(part.max(0) - part.min(0)))
            middle = np.median(part[:, side])
            left = part[:, side] < middle
            if not left.any():  # more than half lie on the lower edge
                above = part[:, side] > middle
                if above.any():
                    middle = part[above, side].min()
                    left = part[:, side] < middle
            if left.any():
                lower, upper = box.copy(), box.copy()
                lower[1, side] = upper[0, side] = middle
                open_ += [(part[left], lower), (part[~left], upper)]
                continue
        found.append(box)
    return np.stack(found)


def boxes_of(corners: np.ndarray, point: Column, radius: Column) -> Column:
    """The boxes that a ball around a point touches, the point's own first."""
    def lists(points: pd.Series, radii: pd.Series) -> pd.Series:
        out, step = [], max(1, (1 << 20) // len(corners))
        for at in range(0, len(points), step):
            p = np.stack(points.iloc[at:at + step].to_numpy())[:, None, :]
            gap = np.maximum(np.maximum(corners[:, 0] - p, p - corners[:, 1]), 0)
            near = np.sqrt(np.square(gap).sum(2)) <= radii.iloc[at:at + step].to_numpy()[:, None] + SLACK
            home = ((corners[:, 0] <= p) & (p < corners[:, 1])).all(2).argmax(1)
            near[np.arange(len(home)), home] = False
            out += [[int(own), *np.flatnonzero(others).tolist()] for own, others in zip(home, near)]
        return pd.Series(out, dtype=object)

    return F.pandas_udf(lists, "array<int>")(point, radius)


def distances(a: np.ndarray, b: np.ndarray, digits: int = 9) -> np.ndarray:
    """Euclidean distances between two sets of points, rounded."""
    total = np.zeros((len(a), len(b)))
    for k in range(a.shape[1]):
        total += np.square(a[:, k, None] - b[None, :, k])
    return np.round(np.sqrt(total), digits)
