"""Outlier factors, density clusters and the elliptic envelope against plain versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lotwise import jobs
from lotwise.operators.components import connected
from lotwise.operators.density import clustered
from lotwise.operators.envelope import with_envelope
from lotwise.operators.mahalanobis import distances as mahalanobis
from lotwise.operators.outlier_factor import outlier_factors


def spread_out(points):
    sd = points.std(0, ddof=1)
    return points[:, points.min(0) < points.max(0)] / sd[points.min(0) < points.max(0)]


def apart(points):
    return np.round(np.sqrt(np.square(points[:, None] - points[None]).sum(2)), 9)


def plain_factors(points, k):
    d = apart(spread_out(points))
    np.fill_diagonal(d, np.inf)
    reach = np.array([np.sort(row[np.isfinite(row)])[:k][-1] for row in d])
    near = d <= reach[:, None]
    density = 1 / np.array([np.maximum(reach[n], row[n]).mean() for n, row in zip(near, d)])
    return np.array([density[n].mean() for n in near]) / density


@pytest.mark.parametrize("n", [2, 15, 700])
def test_outlier_factors_equal_plain_version(spark, n):
    rng = np.random.default_rng(n)
    points = np.column_stack((rng.integers(0, 6, n), rng.normal(size=n).round(1) * 100, np.full(n, 7.0)))
    points = np.unique(np.vstack((points, [[50, 0, 7]])), axis=0)
    rows = [(i, *p) for i, p in enumerate([*points.tolist(), *points[:5].tolist(), [None, 1.0, 1.0]])]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(3)
    found = {r["id"]: r["factor"] for r in outlier_factors(df, ["a", "b", "c"], k=20, box=60).collect()}
    wanted = plain_factors(points, 20)
    assert len(found) == len(rows) and found[len(rows) - 1] is None
    assert [found[i] for i in range(len(rows) - 1)] == pytest.approx([*wanted, *wanted[:5]], rel=1e-9)


def test_a_single_point_is_ordinary(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0)], "a double, b double")
    assert [r["factor"] for r in outlier_factors(df, ["a", "b"]).collect()] == [1.0, 1.0]
    assert outlier_factors(df.limit(0), ["a", "b"]).count() == 0


def plain_clusters(points, radius=0.5, least=5):
    close = np.sqrt(np.square(spread_out(points)[:, None] - spread_out(points)[None]).sum(2)) <= radius
    core = close.sum(1) >= least
    label = np.where(core, np.arange(len(points)), len(points))
    while True:
        lower = np.where(core, np.where(close & core, label[None], len(points)).min(1), len(points))
        if (lower == label).all():
            break
        label = lower
    touched = np.where(close & core, label[None], len(points)).min(1)
    return [("core" if c else "border" if t < len(points) else "noise", None if t == len(points) else int(t)) for c, t in zip(core, touched)]


@pytest.mark.parametrize("box", [1000, 40])
def test_clusters_equal_plain_version(spark, box):
    rng = np.random.default_rng(6)
    line = np.column_stack((np.linspace(0, 60, 150), np.zeros(150)))  # one long cluster through many boxes
    points = np.vstack((line, rng.normal(30, 15, (250, 2)).round(), [[200.0, 200.0]] * 5, [[-90.0, 300.0]]))
    order = rng.permutation(len(points))
    points = points[order]
    rows = [(i, *p) for i, p in enumerate(points.tolist())] + [(9999, None, 1.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(4)
    found = {r["id"]: (r["role"], r["cluster"]) for r in clustered(df, ["a", "b"], "id", radius=0.2, box=box).collect()}
    assert found.pop(9999) == (None, None)
    wanted = plain_clusters(points, 0.2)
    assert [found[i] for i in range(len(points))] == wanted and {r for r, _ in wanted} == {"core", "border", "noise"}


def test_clusters_are_joined_by_shuffle(spark, capsys):
    df = spark.createDataFrame([(i, float(i % 7), float(i % 11)) for i in range(200)], "id long, a double, b double")
    found = clustered(df, ["a", "b"], "id")
    found.collect()
    found.explain()  # as it ran
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan  # a broadcast gathers all points in Spark's driver


def test_clusters_of_equal_and_of_no_rows(spark):
    df = spark.createDataFrame([(i, 1.0, 2.0) for i in range(6)], "id long, a double, b double")
    assert {(r["role"], r["cluster"]) for r in clustered(df, ["a", "b"], "id").collect()} == {("core", 0)}
    assert {(r["role"], r["cluster"]) for r in clustered(df.where("id < 3"), ["a", "b"], "id").collect()} == {("noise", None)}
    assert clustered(df.limit(0), ["a", "b"], "id").count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (300, 300)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == (
        {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199, 300: 300})


def test_soaking_clusters_equal_plain_version(spark, sf001):
    rows = jobs.soaking_session_clusters(spark, sf001).toPandas().set_index("session_id")
    measures = ["soak_time", "actual_soaking_time_in_minutes", "crate_weight", "soakin_count"]
    held = jobs.soaking_session_features(spark, sf001).toPandas().dropna(subset=measures).sort_values("session_id")
    wanted = plain_clusters(held[measures].to_numpy(float))
    ids = held["session_id"].tolist()
    assert rows["role"].notna().sum() == len(held)
    for session, (role, cluster) in zip(ids, wanted):
        assert rows.at[session, "role"] == role
        assert pd.isna(rows.at[session, "cluster"]) if cluster is None else rows.at[session, "cluster"] == ids[cluster]


def check_envelope(points, core, distance, outlier):
    """The core is the nearest half by its own measure, and at least as dense as the one around the medians."""
    n, h = len(points), min(len(points), (len(points) + points.shape[1] + 1) // 2)
    assert core.sum() == h
    off = points - points[core].mean(0)
    covariance = np.cov(points[core].T)
    own = np.sqrt(np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off))
    assert distance == pytest.approx(own, rel=1e-6)
    assert own[core].max() <= (own[~core].min() if n > h else np.inf) + 1e-9
    gap = np.abs(points - np.median(points, 0))
    mad = np.median(gap, 0)
    start = np.argsort(np.square(gap / np.where(mad == 0, 1, mad)).sum(1), kind="stable")[:h]
    assert np.linalg.det(covariance) <= np.linalg.det(np.cov(points[start].T)) * (1 + 1e-9)
    assert (outlier == (distance > np.quantile(distance, 0.99))).all()


def test_envelope_finds_outliers_that_hide_together(spark):
    rng = np.random.default_rng(8)
    good = rng.normal(size=(700, 3)) @ np.array([[1, 0.9, 0.2], [0, 0.3, 0.1], [0, 0, 0.5]])
    bad = rng.normal(size=(260, 3)) * 0.1 + [4, -4, 0]  # planted, and many enough to bend an ordinary covariance
    points = np.vstack((good, bad))
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())] + [(5000, None, 1.0, 1.0)], "id long, a double, b double, c double")
    found = with_envelope(df.repartition(3), ["a", "b", "c"]).orderBy("id").toPandas()
    assert found.iloc[-1][["core", "distance", "outlier"]].isna().all()
    found = found.iloc[:-1]
    distance = found["distance"].to_numpy(float)
    check_envelope(points, found["core"].to_numpy(bool), distance, found["outlier"].to_numpy(bool))
    assert distance[700:].min() > 1.5 * np.quantile(distance[:700], 0.99)
    plain = mahalanobis({"t": df}, {"t": ["a", "b", "c"]}, 0.99).toPandas()
    assert not plain.loc[[m[0] > 3 and m[1] < -3 for m in plain["measures"]], "outlier"].any()


def test_envelope_of_receipt_lines(spark, sf001):
    measures = ["quantity", "received_boxes", "count", "price"]
    lines = spark.read.parquet(f"{sf001}/grn_items.parquet").toPandas().dropna(subset=measures)
    rows = jobs.receipt_line_envelope(spark, sf001).toPandas().set_index("grn_item_id").loc[lines["grn_item_id"]]
    check_envelope(lines[measures].to_numpy(float), rows["core"].to_numpy(bool), rows["distance"].to_numpy(float), rows["outlier"].to_numpy(bool))


def test_envelope_of_few_and_equal_rows(spark):
    df = spark.createDataFrame([(i, 1.0, float(i)) for i in range(4)], "id long, a double, b double")
    rows = with_envelope(df, ["a", "b"]).collect()
    assert all(r["distance"] is None and r["outlier"] is None for r in rows) and sum(r["core"] for r in rows) == 3
    assert with_envelope(df.limit(0), ["a", "b"]).count() == 0 and with_envelope(df.limit(1), ["a", "b"]).first()["core"]
