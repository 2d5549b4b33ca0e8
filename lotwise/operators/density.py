"""Density clustering (DBSCAN): groups of points that lie close together, and noise.

Space is cut into cells so small that all points of a cell are neighbours. A cell with
enough points then has core points only, and a cell's core points share a cluster, so
most of the work is done on cells, whose number depends on the space that the points
fill rather than on how many they are. Points are compared one by one only for thinly
filled cells, and between cells that nothing simpler has shown to be linked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.components import connected
from lotwise.operators.space import boxes, boxes_of, scaled
from lotwise.session import by_shuffle, settled

# Cells that are compared with each other in one piece.
BOX = 200
# Distances count as if rounded to 12 digits.
SLACK = 5e-13


def _length(sides: list[Column]) -> Column:
    return F.sqrt(sum((s * s for s in sides), F.lit(0.0)))


def _apart(width: int, a: str = "point", b: str = "other_point") -> Column:
    """Distance between two points."""
    return _length([F.col(a)[i] - F.col(b)[i] for i in range(width)])


def _gap(width: int, low: str, high: str, other_low: str = "other_low", other_high: str = "other_high") -> Column:
    """The least distance that points of two boxes can have."""
    return _length([F.greatest(F.col(low)[i] - F.col(other_high)[i], F.col(other_low)[i] - F.col(high)[i], F.lit(0.0)) for i in range(width)])


def _span(width: int) -> Column:
    """The greatest distance that points of two boxes can have."""
    return _length([F.greatest(F.col("high")[i] - F.col("other_low")[i], F.col("other_high")[i] - F.col("low")[i]) for i in range(width)])


def _extent(width: int) -> list[Column]:
    """Lower and upper corner of the box around a group's points."""
    return [F.array(*[f(F.col("point")[i]) for i in range(width)]).cast("array<double>").alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]


def _others(df: DataFrame, *columns: str) -> DataFrame:
    """Columns of ``df`` under names that start with ``other``."""
    return df.select(*[F.col(c).alias(f"other_{c}") for c in columns])


def _near_cells(cells: DataFrame, width: int, radius: float, box: int) -> DataFrame:
    """Pairs of cells (``cell``, ``other_cell``), each with itself too, that may hold points within ``radius``."""
    middle = F.zip_with("low", "high", lambda a, b: (a + b) / 2)
    placed = settled(cells.select("cell", "low", "high", middle.alias("point")))
    # No cell is wider than the radius, so middles are at most twice as far apart.
    visits = settled(placed.withColumn("boxes", boxes_of(boxes(placed, box), F.col("point"), F.lit(2 * radius))))
    home = _others(visits.withColumn("box", F.get("boxes", F.lit(0))), "cell", "low", "high", "box")
    return (visits.select("cell", "low", "high", F.explode("boxes").alias("visited"))
            .join(by_shuffle(home), F.col("visited") == F.col("other_box"))
            .where(_gap(width, "low", "high") <= radius + SLACK).select("cell", "other_cell"))


def _linked_cells(core: DataFrame, near: DataFrame, width: int, radius: float) -> DataFrame:
    """(``cell``, ``cluster``): the name of the cluster that each cell's ``core`` points belong to."""
    # The outermost points of a cell are the likeliest to have neighbours in the next one.
    outer = [f("point", F.col("point")[i]) for i in range(width) for f in (F.min_by, F.max_by)]
    held = settled(core.groupBy("cell").agg(*_extent(width), F.min("name").alias("name"),
                                            F.array_distinct(F.array(*outer)).cast("array<array<double>>").alias("outer")))
    pairs = settled(near.where("cell < other_cell").join(by_shuffle(held.drop("name")), "cell")
                    .join(by_shuffle(_others(held, "cell", "low", "high", "outer")), "other_cell")
                    .where(_gap(width, "low", "high") <= radius + SLACK).withColumn("sure", _span(width) <= radius))
    met = (pairs.where("not sure").select("cell", "other_cell", F.explode("outer").alias("point"), "other_outer")
           .select("cell", "other_cell", "point", F.explode("other_outer").alias("other_point")).where(_apart(width) <= radius + SLACK))
    links = pairs.where("sure").select("cell", "other_cell").union(met.select("cell", "other_cell")).union(held.select("cell", "cell"))
    groups = connected(links.toDF("a", "b")).select(F.col("node").alias("cell"), "root")

    # Every other pair of cells could still join two groups, so all its points that reach far enough are compared.
    open_ = settled(pairs.where("not sure").drop("outer", "other_outer", "sure").join(by_shuffle(groups), "cell")
                    .join(by_shuffle(_others(groups, "cell", "root")), "other_cell").where("root <> other_root"))
    reaching = (core.select("cell", "point").join(by_shuffle(open_), "cell")
                .where(_gap(width, "point", "point") <= radius + SLACK))
    touching = (reaching.join(by_shuffle(_others(core, "cell", "point")), "other_cell")
                .where((_gap(width, "low", "high", "other_point", "other_point") <= radius + SLACK) & (_apart(width) <= radius + SLACK)))
    joined = connected(touching.select(F.col("root").alias("a"), F.col("other_root").alias("b")).union(groups.select("root", "root")))
    of_cell = groups.join(by_shuffle(joined.select(F.col("node").alias("root"), F.col("root").alias("whole"))), "root")
    named = held.select("cell", "name").join(by_shuffle(of_cell), "cell")
    names = named.groupBy("whole").agg(F.min("name").alias("cluster"))
    return settled(named.join(by_shuffle(names), "whole").select("cell", "cluster"))


def clustered(df: DataFrame, measures: list[str], name: str, radius: float = 0.5, least: int = 5, box: int = BOX) -> DataFrame:
    """``df`` with ``role`` and ``cluster``, by the density of rows over ``measures``.

    A row with ``least`` rows within ``radius``, itself included, is ``core``. Core rows linked
    by others within that distance are a cluster, named by the lowest value of column
    ``name`` among them. Another row near a core row is ``border`` and joins the lowest-named
    cluster it touches; the rest is ``noise``. Each measure is divided by its standard
    deviation; a constant one counts for nothing. Both columns are null if a measure is missing.
    """
    numbers = [f"_{m}" for m in measures]
    rows = df.dropna(subset=measures).select(F.col(name).alias("name"), *[F.col(m).cast("double").alias(f"_{m}") for m in measures])
    # Equal rows are one point that counts several times.
    places = settled(scaled(rows, numbers).groupBy(*numbers, "point").agg(F.count("*").alias("n"), F.min("name").alias("name"))
                     .withColumn("id", F.monotonically_increasing_id()))
    width = len((places.select("point").first() or [[]])[0])
    side = radius / math.sqrt(max(width, 1)) * (1 - 1e-9)
    grid = F.array(*[F.floor(F.col("point")[i] / side) for i in range(width)]).cast("array<long>")
    cells = settled(places.groupBy(grid.alias("grid")).agg(F.sum("n").alias("held"), *_extent(width))
                    .withColumn("cell", F.monotonically_increasing_id()))
    points = settled(places.withColumn("grid", grid).join(by_shuffle(cells.select("grid", "cell", "held")), "grid").drop("grid"))
    near = settled(_near_cells(cells, width, radius, box))

    around = points.where(F.col("held") < least).select("id", "cell", "point").join(by_shuffle(near), "cell").drop("cell")
    counts = (around.join(by_shuffle(_others(points, "cell", "point", "n")), "other_cell").where(_apart(width) <= radius + SLACK)
              .groupBy("id").agg(F.sum("other_n").alias("close")))
    marked = settled(points.join(by_shuffle(counts), "id", "left")
                     .withColumn("core", (F.col("held") >= least) | (F.col("close") >= least)).drop("close", "held"))
    core = marked.where("core")
    clusters = _linked_cells(core, near, width, radius)
    # A point that isn't core joins the lowest-named cluster among its core neighbours.
    beside = (marked.where("not core").select("id", "cell", "point").join(by_shuffle(near), "cell").drop("cell")
              .join(by_shuffle(_others(clusters, "cell", "cluster")), "other_cell")
              .join(by_shuffle(_others(core, "cell", "point")), "other_cell").where(_apart(width) <= radius + SLACK)
              .groupBy("id").agg(F.min("other_cluster").alias("beside")))
    found = marked.join(by_shuffle(clusters), "cell", "left").join(by_shuffle(beside), "id", "left")
    role = F.when(F.col("core"), "core").when(F.col("beside").isNotNull(), "border").otherwise("noise")
    of_point = found.select(*numbers, role.alias("role"), F.when(F.col("core"), F.col("cluster")).otherwise(F.col("beside")).alias("cluster"))
    same = [F.col(m).cast("double") == F.col(f"_{m}") for m in measures]
    return df.join(by_shuffle(of_point), same, "left").select(*df.columns, "role", "cluster")
