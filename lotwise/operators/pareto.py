"""Rows that no other row beats on all criteria at once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import settled

DIGITS = 9


def front(points: np.ndarray) -> np.ndarray:
    """Which points no other point beats: at least as good everywhere and better somewhere."""
    # In this order a point can only be beaten by earlier ones, and by one on the front if at all.
    order = np.lexsort(-points.T[::-1])
    kept: list[int] = []
    best = np.empty_like(points)
    for i in order.tolist():
        earlier, p = best[:len(kept)], points[i]
        if not ((earlier >= p).all(1) & (earlier > p).any(1)).any():
            best[len(kept)] = p
            kept.append(i)
    return np.sort(np.array(kept, np.int64))


def unbeaten(df: DataFrame, impacts: Mapping[str, str], parts: int = 64, merge: int = 4) -> DataFrame:
    """The rows of ``df`` that no other beats; equal rows stay or go together.

    ``impacts`` says of each criterion whether more (``+``) or less (``-``) is better. A
    missing value counts as the criterion's mean, a criterion without any is ignored.
    Each of ``parts`` partitions finds its own front; ``merge`` fronts at a time are then
    joined and reduced, so the last task sees few more rows than the result has.
    """
    rows = settled(df.withColumn("_row", F.monotonically_increasing_id()))
    means = rows.agg(*[F.avg(c).alias(c) for c in impacts]).first().asDict()
    used = [c for c in impacts if means[c] is not None]
    if not used:
        return df
    sign = {"+": 1.0, "-": -1.0}
    points = rows.select("_row", F.array(*[F.round(F.coalesce(F.col(c).cast("double"), F.lit(means[c])), DIGITS) * sign[impacts[c]]
                                           for c in used]).alias("point"))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"_row": [], "point": []})
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True) if len(held) else frame
            held = held.iloc[front(np.stack(held["point"].to_numpy()))] if len(held) else held
        if len(held):
            yield held

    while True:
        points = points.repartition(parts).mapInPandas(reduce, "_row long, point array<double>")
        if parts == 1:
            return rows.join(points, "_row", "left_semi").drop("_row")
        parts = -(-parts // merge)
