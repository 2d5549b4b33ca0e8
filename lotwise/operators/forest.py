"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting:

1. Every row draws a seeded number for every tree, and a tree takes the
   ``psi = min(max_samples, n)`` rows with its smallest numbers: a uniform sample
   of all rows, without replacement, independent of the other trees.
2. Only draws below a rate that leaves little more than ``psi`` rows per tree
   are shuffled, whatever the data size.
3. Trees grow in parallel, one ``applyInPandas`` group per tree, to depth
   ``ceil(log2 psi)``: each node splits a random non-constant feature at a
   uniform point between its minimum and maximum.
4. The trees form a node table; its size is bounded by
   ``n_trees * (2 * psi - 1)`` rows, so it may be broadcast.

Scoring walks every tree for a whole Arrow batch at once with NumPy
(``mapInPandas``): ``score = 2 ** (-E[h] / c(psi))`` where ``h`` is the depth
of the leaf reached plus ``c(leaf size)``. The label is -1 when the score
exceeds the ``1 - contamination`` quantile of the training scores, else 1.
Rows with a missing feature get a NULL score and label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.operators.quantiles import exact_quantiles

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(n: float) -> float:
    """``c(n)``: mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


@dataclass(frozen=True)
class ForestParams:
    n_trees: int = 100
    max_samples: int = 256
    contamination: float = 0.01
    seed: int = 42


@dataclass
class Forest:
    """A fitted forest: its node table, feature order and cut-off."""

    nodes: DataFrame
    features: list[str]
    psi: int
    threshold: float | None
    params: ForestParams

    def as_table(self) -> DataFrame:
        """Node table with the forest's settings on every row, for storage."""
        return self.nodes.select(
            "*", F.lit(",".join(self.features)).alias("features"), F.lit(self.psi).alias("psi"),
            F.lit(self.threshold).cast("double").alias("score_threshold"),
            F.lit(self.params.contamination).alias("contamination"),
            F.lit(self.params.seed).alias("seed"))

    @classmethod
    def from_table(cls, table: DataFrame) -> Forest:
        """Load a stored forest (the node table is small by construction)."""
        first = table.select("features", "psi", "score_threshold", "contamination", "seed").first()
        nodes = table.select(*[f.name for f in NODE_SCHEMA.fields])
        trees = table.select(F.max("tree")).first()[0] + 1
        params = ForestParams(n_trees=trees, max_samples=first["psi"],
                              contamination=first["contamination"], seed=first["seed"])
        return cls(nodes, first["features"].split(","), first["psi"], first["score_threshold"], params)


def _grow(features: list[str], psi: int, seed: int):
    limit = max(1, math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[features].to_numpy(dtype=float)
        rows = []

        def build(idx: np.ndarray, depth: int) -> int:
            node = len(rows)
            rows.append(None)
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if depth >= limit or len(idx) <= 1 or varying.size == 0:
                rows[node] = (tree, node, -1, float("nan"), -1, -1, len(idx), depth)
                return node
            q = int(rng.choice(varying))
            p = float(rng.uniform(lo[q], hi[q]))
            go_left = sub[:, q] < p
            if go_left.all() or not go_left.any():
                rows[node] = (tree, node, -1, float("nan"), -1, -1, len(idx), depth)
                return node
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            rows[node] = (tree, node, q, p, left, right, len(idx), depth)
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


def _u(seed_col, tree) -> F.Column:
    """A uniform draw in [0, 1) from a seeded hash of a row key and a tree."""
    h = F.xxhash64(seed_col, F.lit(tree) if isinstance(tree, int) else tree)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def fit_forest(df: DataFrame, features: Sequence[str], params: ForestParams = ForestParams(),
               sample_cutoff: bool = True) -> Forest:
    """Fit an isolation forest on the rows of ``df`` where every feature is present."""
    features = list(features)
    present = df.select(*[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    for f in features:
        present = present.where(F.col(f).isNotNull() & ~F.isnan(f))
    n = present.count()
    if n == 0:
        raise ValueError("no rows with every feature present")
    psi = min(params.max_samples, n)
    trees = F.sequence(F.lit(0), F.lit(params.n_trees - 1))
    keyed = present.withColumn("_r", F.rand(params.seed))
    w = Window.partitionBy("tree").orderBy("_u")
    # Each tree keeps the psi rows with its smallest draws among all rows. Draws above
    # the rate cannot be among them, short of a draw six deviations off; then it doubles.
    rate = (psi + 6.0 * math.sqrt(psi) + 16.0) / n
    while True:
        drawn = F.filter(trees, lambda tree: _u(F.col("_r"), tree) < min(rate, 1.0))
        # At most n_trees * psi rows: kept, as the size check and the growth below both read them.
        samples = (keyed.select(*features, "_r", F.explode(drawn).alias("tree"))
                   .withColumn("_u", _u(F.col("_r"), F.col("tree")))
                   .withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= psi)
                   .select("tree", *features).persist())
        if rate >= 1.0 or samples.count() == params.n_trees * psi:
            break
        samples.unpersist()
        rate *= 2
    nodes = samples.groupBy("tree").applyInPandas(_grow(features, psi, params.seed), NODE_SCHEMA)
    node_rows = nodes.collect()
    samples.unpersist()
    spark = df.sparkSession
    nodes_df = spark.createDataFrame(node_rows, NODE_SCHEMA)
    forest = Forest(nodes_df, features, psi, None, params)
    if sample_cutoff:
        # Training scores are read by both quantile passes; score them once.
        scored = score_forest(present, forest, keep=[]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cut = exact_quantiles(scored.withColumn("_k", F.lit(0)), ["_k"], "anomaly_score",
                                  [1.0 - params.contamination], ["cut"]).first()
        finally:
            scored.unpersist()
        forest.threshold = cut["cut"] if cut else None
    return forest


def _forest_arrays(forest: Forest):
    rows = forest.nodes.orderBy("tree", "node").collect()
    n_trees = max(r["tree"] for r in rows) + 1
    max_nodes = max(r["node"] for r in rows) + 1
    feat = np.full((n_trees, max_nodes), -1, dtype=np.int64)
    thr = np.zeros((n_trees, max_nodes))
    left = np.zeros((n_trees, max_nodes), dtype=np.int64)
    right = np.zeros((n_trees, max_nodes), dtype=np.int64)
    leaf_h = np.zeros((n_trees, max_nodes))
    for r in rows:
        t, k = r["tree"], r["node"]
        feat[t, k] = r["feature"]
        thr[t, k] = r["threshold"] if r["feature"] >= 0 else 0.0
        left[t, k], right[t, k] = r["left"], r["right"]
        leaf_h[t, k] = r["depth"] + average_path(r["size"])
    depth = max(r["depth"] for r in rows) + 1
    return feat, thr, left, right, leaf_h, depth


def score_forest(df: DataFrame, forest: Forest, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``anomaly_score`` and ``label`` for every row of ``df``."""
    feat, thr, left, right, leaf_h, depth = _forest_arrays(forest)
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((feat, thr, left, right, leaf_h, depth))
    norm = average_path(forest.psi)
    cut = forest.threshold
    features = forest.features
    keep = list(keep)
    inner = df.select(*[F.col(f"`{k}`") for k in keep],
                      *[F.col(f"`{f}`").cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    out_schema = T.StructType(
        [inner.schema[k] for k in keep]
        + [T.StructField("anomaly_score", T.DoubleType()), T.StructField("label", T.IntegerType())])
    xcols = [f"_x{i}" for i in range(len(features))]

    def score(batches):
        feat, thr, left, right, leaf_h, max_depth = bc.value
        n_trees = feat.shape[0]
        for pdf in batches:
            x = pdf[xcols].to_numpy(dtype=float)
            ok = ~np.isnan(x).any(axis=1)
            xs = np.nan_to_num(x)
            # Walk all trees at once: node[i, t] is row i's current node in tree t.
            tree_idx = np.arange(n_trees)[None, :]
            node = np.zeros((len(x), n_trees), dtype=np.int64)
            for _ in range(max_depth):
                f = feat[tree_idx, node]
                inside = f >= 0
                if not inside.any():
                    break
                fv = np.take_along_axis(xs, np.where(inside, f, 0), axis=1)
                nxt = np.where(fv < thr[tree_idx, node], left[tree_idx, node], right[tree_idx, node])
                node = np.where(inside, nxt, node)
            total = leaf_h[tree_idx, node].sum(axis=1)
            s = np.power(2.0, -(total / n_trees) / norm) if norm > 0 else np.ones(len(x))
            out = pdf[keep].copy()
            out["anomaly_score"] = np.where(ok, s, np.nan)
            if cut is None:
                out["label"] = pd.array([None] * len(x), dtype="Int32")
            else:
                lab = np.where(s > cut, -1, 1)
                out["label"] = pd.array(np.where(ok, lab, 0), dtype="Int32")
                out.loc[~ok, "label"] = pd.NA
            out["anomaly_score"] = out["anomaly_score"].astype("float64")
            yield out

    scored = inner.mapInPandas(score, out_schema)
    return scored.withColumn("anomaly_score", F.nanvl("anomaly_score", F.lit(None).cast("double")))
