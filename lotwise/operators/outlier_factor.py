"""Local outlier factor: how much sparser a point lies than its nearest neighbours.

Neighbours are exact. A point first finds some in its own box, which bounds how far
the nearest can be, and then visits the other boxes that are no further away.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.space import boxes, boxes_of, distances, scaled
from lotwise.session import settled

BOX = 1_000
# Points of a box that are compared in one piece.
ROWS = 1_000


def _nearest_at_home(k: int):
    def bound(points: pd.DataFrame) -> pd.DataFrame:
        """The distance within which each point has ``k`` others in its own box; infinite if there are fewer."""
        held, radius = np.stack(points["point"].to_numpy()), np.full(len(points), np.inf)
        if len(held) > k:
            for at in range(0, len(held), ROWS):  # the point itself is the nearest
                radius[at:at + ROWS] = np.partition(distances(held[at:at + ROWS], held), k, axis=1)[:, k]
        return points.assign(radius=radius)

    return bound


def _nearest_in_box(k: int):
    def search(points: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` nearest points of a box to each of its own and its visitors, ties included."""
        at_home = (points["box"] == points["visited"]).to_numpy()
        held, ids = np.stack(points["point"].to_numpy()), points["id"].to_numpy()
        home, near = np.flatnonzero(at_home), []
        for at in range(0, len(held), ROWS):
            d = distances(held[at:at + ROWS], held[home])
            d[ids[at:at + ROWS, None] == ids[home][None, :]] = np.inf
            limit = points["radius"].to_numpy()[at:at + ROWS]
            if len(home) > k:
                limit = np.minimum(limit, np.partition(d, k - 1, axis=1)[:, k - 1])
            for row, most in zip(d, limit):
                found = np.flatnonzero((row <= most) & np.isfinite(row))
                near.append([{"distance": x, "other": o} for x, o in zip(row[found].tolist(), ids[home[found]].tolist())])
        return pd.DataFrame({"id": ids, "near": near})

    return search


def neighbours(points: DataFrame, k: int, box: int = BOX) -> DataFrame:
    """The ``reach`` of each of the ``points`` (id, point), the distance to its ``k``-th nearest other
    one or the farthest if there are fewer, and all others ``near`` that are no farther."""
    corners = boxes(points, max(box, 4 * k))
    home = points.select("id", "point", F.get(boxes_of(corners, F.col("point"), F.lit(0.0)), F.lit(0)).alias("box"))
    known = settled(home.groupBy("box").applyInPandas(_nearest_at_home(k), "id long, point array<double>, box int, radius double"))
    found = (known.withColumn("visited", F.explode(boxes_of(corners, F.col("point"), F.col("radius")))).groupBy("visited")
             .applyInPandas(_nearest_in_box(k), "id long, near array<struct<distance:double,other:long>>"))
    near = F.array_sort(F.flatten(F.collect_list("near")))
    rows = found.groupBy("id").agg(near.alias("near")).withColumn("reach", F.get("near", F.least(F.size("near"), F.lit(k)) - 1)["distance"])
    return settled(rows.withColumn("near", F.filter("near", lambda o: o["distance"] <= F.col("reach"))))


def outlier_factors(df: DataFrame, measures: list[str], k: int = 20, box: int = BOX) -> DataFrame:
    """``df`` with ``factor``, the local outlier factor over ``measures`` among its distinct points.

    About 1 is ordinary, more is sparser than the neighbours. Each measure is divided by its
    standard deviation; a constant one counts for nothing. Null if a measure is missing; 1
    for a single point.
    """
    numbers = [F.col(m).cast("double").alias(f"_{m}") for m in measures]
    distinct = df.dropna(subset=measures).select(*numbers).distinct().withColumn("id", F.monotonically_increasing_id())
    points = settled(scaled(settled(distinct), [f"_{m}" for m in measures]))
    near = neighbours(points.where(F.size("point") > 0), k, box)
    pairs = near.select("id", F.inline("near"))
    others = near.select(F.col("id").alias("other"), F.col("reach"))
    apart = F.greatest("reach", "distance")
    density = settled(pairs.join(others, "other").groupBy("id").agg(F.try_divide(F.lit(1.0), F.avg(apart)).alias("density")))
    around = (pairs.join(density.select(F.col("id").alias("other"), F.col("density").alias("beside")), "other")
              .groupBy("id").agg(F.avg("beside").alias("beside")))
    factors = density.join(around, "id").select("id", (F.col("beside") / F.col("density")).alias("factor"))
    of_point = points.join(factors, "id", "left").select(*[f"_{m}" for m in measures], F.coalesce("factor", F.lit(1.0)).alias("factor"))
    same = [F.col(m).cast("double") == F.col(f"_{m}") for m in measures]
    return df.join(of_point, same, "left").select(*df.columns, "factor")
