"""Generic operators against brute force: quantiles, ranks, column functions,
snapshot history, streaming scoring and the isolation forest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.functions.scalar import date_operator, pouches_per_carton, whole_months
from lotwise.operators import quantiles
from lotwise.operators.forest import ForestParams, fit_forest, score_forest
from lotwise.operators.quantiles import approx_quantiles, exact_quantiles
from lotwise.operators.ranking import average_rank
from lotwise.sources.sinks import append_snapshot, read_history


def test_exact_quantiles_match_numpy_for_small_large_and_tied_groups(spark):
    rng = np.random.default_rng(7)
    groups = {
        "one": [3.5],
        "two": [1.0, 4.0],
        "small": list(rng.normal(size=37)),
        "large": list(rng.lognormal(size=120_000)),
        "ties": list(rng.integers(0, 5, size=50_000).astype(float)),
        "hot": [2.0] * 40_000 + [1.0, 3.0],
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("small", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.25, 0.5, 0.75, 0.99]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        want = np.quantile(np.array(vs), probs)
        assert got[g]["n"] == len(vs)
        for i, w in enumerate(want):
            assert got[g][f"q{i}"] == pytest.approx(w, rel=1e-12, abs=1e-12), (g, probs[i])


def test_approx_quantiles_stay_within_rank_band(spark):
    rng = np.random.default_rng(3)
    vs = np.sort(rng.exponential(size=30_000))
    df = spark.createDataFrame([(float(v),) for v in vs], "v double").withColumn("k", F.lit(1))
    r = approx_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], accuracy=1000).first()
    n = len(vs)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        rank = np.searchsorted(vs, r[f"q{i}"])
        assert abs(rank - p * (n - 1)) <= 0.01 * n


def test_average_rank_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    values = [float(v) for v in rng.integers(0, 300, size=4000)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["rank"] for r in average_rank(df, "v", buckets=16).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
            continue
        above = sum(1 for x in present if x > v)
        ties = sum(1 for x in present if x == v)
        assert got[i] == above + (ties + 1) / 2


def test_pouches_per_carton(spark):
    styles = ["6x2", "10x1", "100x1", "x", None, "6X2", "20x0.5", ""]
    df = spark.createDataFrame([(s,) for s in styles], "s string")
    got = [r[0] for r in df.select(pouches_per_carton("s")).collect()]
    assert got == [6, 10, 10, 0, None, 6, 20, 0]


def test_whole_months_truncate(spark):
    pairs = [("2026-01-31 00:00:00", "2026-02-28 00:00:00", 0),
             ("2026-05-31 00:17:14", "2026-07-01 00:00:00", 1),
             ("2024-07-10 04:25:00", "2026-07-01 00:00:00", 23),
             ("2026-07-01 00:00:00", "2026-07-01 00:00:00", 0),
             ("2026-03-15 10:00:00", "2026-01-15 11:00:00", -1)]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b))
                                for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_months("a", "b")).collect()]
    assert got == [p[2] for p in pairs]


def test_date_operators_include_both_ends(spark):
    days = [dt.datetime(2026, 1, 14, 23, 59), dt.datetime(2026, 1, 15, 0, 0), dt.datetime(2026, 1, 15, 23, 59),
            dt.datetime(2026, 2, 15, 0, 0), dt.datetime(2026, 2, 16, 0, 0)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz").withColumn("d", F.to_date("ts"))
    count = {op: df.where(date_operator("d", op, "2026-01-15", "2026-02-15")).count()
             for op in ("equals", "notEquals", "beforeDate", "beforeOrOnDate", "afterDate",
                        "afterOrOnDate", "inDateRange", "notInDateRange")}
    assert count == {"equals": 2, "notEquals": 3, "beforeDate": 1, "beforeOrOnDate": 3, "afterDate": 2,
                     "afterOrOnDate": 4, "inDateRange": 3, "notInDateRange": 2}
    with pytest.raises(ValueError):
        date_operator("d", "inDateRange", "2026-01-15")
    with pytest.raises(ValueError):
        date_operator("d", "sometimes", "2026-01-15")


def test_snapshot_history_appends_once_and_ignores_unfinished_writes(spark):
    history = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    rows = spark.createDataFrame([(1, 0.5), (2, 0.25)], "farmer_id long, score double")
    first = append_snapshot(rows, history, "s1")
    again = append_snapshot(rows.withColumn("score", F.lit(9.0)), history, "s1")
    assert sorted(r["score"] for r in first.collect()) == [0.25, 0.5]
    assert sorted(r["score"] for r in again.collect()) == [0.25, 0.5]
    # A write that never committed (as after a crash) is invisible.
    rows.write.parquet(os.path.join(history, "snapshot=s2", "attempt=unfinished"))
    append_snapshot(rows, history, "s3")
    seen = read_history(spark, history)
    assert sorted({r["snapshot"] for r in seen.collect()}) == ["s1", "s3"]
    assert seen.count() == 4


def test_streaming_scoring_equals_batch_and_resumes(spark, sf001):
    from lotwise.plans import anomalies as A
    from lotwise.sources.tables import Tables
    from lotwise.streaming import scoring as ST

    t = Tables.at(spark, sf001)
    bounds = A.fit_table_bounds(t, ["pp_soaking_readings"])
    batch = A.score_table(t, "pp_soaking_readings", bounds)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    out = ST.run_until_caught_up(spark, sf001, "pp_soaking_readings", bounds, f"{run}/sink", f"{run}/ck")
    assert out.columns == batch.columns
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    again = ST.run_until_caught_up(spark, sf001, "pp_soaking_readings", bounds, f"{run}/sink", f"{run}/ck")
    assert again.count() == batch.count()


def test_forest_finds_planted_outliers_under_any_partitioning(spark):
    rng = np.random.default_rng(5)
    normal = rng.normal(50, 5, size=(3000, 3))
    planted = rng.normal(50, 5, size=(30, 3)) + np.array([80, -60, 70])
    rows = [(i, *map(float, x)) for i, x in enumerate(np.vstack([normal, planted]))]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    rows_null = spark.createDataFrame([(99999, None, 1.0, 1.0)], "id int, a double, b double, c double")
    params = ForestParams(n_trees=50, max_samples=128, contamination=0.01, seed=42)
    for data in (df, df.repartition(5)):
        forest = fit_forest(data, ["a", "b", "c"], params)
        scored = {r["id"]: r for r in score_forest(data.unionByName(rows_null), forest, ["id"]).collect()}
        assert scored[99999]["label"] is None and scored[99999]["anomaly_score"] is None
        flagged = {i for i, r in scored.items() if r["label"] == -1}
        assert len(flagged & set(range(3000, 3030))) >= 27
        assert 0.005 * 3030 <= len(flagged) <= 0.02 * 3030
        assert all(0 < r["anomaly_score"] <= 1 for i, r in scored.items() if i != 99999)


def test_stream_picks_up_files_as_they_arrive(spark, sf001):
    from lotwise.plans import anomalies as A
    from lotwise.sources.tables import Tables
    from lotwise.streaming import scoring as ST

    t = Tables.at(spark, sf001)
    bounds = A.fit_table_bounds(t, ["grn_items"])
    rows = t["grn_items"]
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # The table arrives in two files; the second lands after the first run.
    first, second = rows.where(F.col("grn_item_id") % 2 == 0), rows.where(F.col("grn_item_id") % 2 == 1)
    first.coalesce(1).write.parquet(f"{landing}/part1")
    os.rename(glob_one(f"{landing}/part1"), f"{landing}/grn_items-1.parquet")
    out = ST.run_until_caught_up(spark, landing, "grn_items", bounds, f"{run}/sink", f"{run}/ck")
    assert out.count() == first.count()
    second.coalesce(1).write.parquet(f"{landing}/part2")
    os.rename(glob_one(f"{landing}/part2"), f"{landing}/grn_items-2.parquet")
    out = ST.run_until_caught_up(spark, landing, "grn_items", bounds, f"{run}/sink", f"{run}/ck")
    batch = A.score_table(t, "grn_items", bounds)
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def glob_one(folder: str) -> str:
    import glob

    (path,) = glob.glob(f"{folder}/part-*.parquet")
    return path


def test_csv_report_round_trip(spark):
    from lotwise.sources.sinks import read_csv_report, write_csv

    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    df = spark.createDataFrame([("U1", 1.5, True), ("U2", None, False)], "unit_id string, x double, f boolean")
    write_csv(df, f"{folder}/out")
    back = read_csv_report(spark, f"{folder}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_conform_casts_and_fills_declared_columns(spark):
    from lotwise.sources.tables import SCHEMAS, conform

    raw = spark.createDataFrame([("7", "1", "2026-01-01 10:00:00", "extra")],
                                "GRN_ID string, indent_no string, grn_date string, note string")
    out = conform(raw, "grn")
    assert out.schema == SCHEMAS["grn"]
    r = out.first()
    assert (r["grn_id"], r["indent_no"], r["created_at"]) == (7, 1, None)
    assert r["grn_date"] == dt.datetime(2026, 1, 1, 10, 0)


def test_exact_quantiles_narrow_wide_bands_again(spark, monkeypatch):
    """With a coarse first sketch and short bands the result stays exact and nothing falls back."""
    monkeypatch.setattr(quantiles, "BAND_VALUES", 500)
    monkeypatch.setattr(quantiles, "_STEPS", 50)
    monkeypatch.setattr(quantiles, "_exact_fallback", None)
    rng = np.random.default_rng(4)
    groups = {"smooth": rng.normal(size=30_000), "tied": np.repeat([1.0, 2.0, 3.5], 5000),
              "mixed": np.concatenate([np.full(9000, 7.0), rng.exponential(9, 9000)]), "small": np.array([4.0, 1.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.999]
    found = exact_quantiles(rows, ["g"], "v", probs, accuracy=30).collect()
    assert {r["g"] for r in found} == set(groups)
    for r in found:
        assert [r[f"q{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(groups[r["g"]], probs), rel=1e-12)


def test_exact_quantiles_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float),
                                st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                      min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None)
    @given(st.lists(values, min_size=1, max_size=3))
    def check(groups):
        rows = [(g, v) for g, vs in enumerate(groups) for v in vs]
        df = spark.createDataFrame(rows, "g int, v double")
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9]).collect()}
        for g, vs in enumerate(groups):
            present = [v for v in vs if v is not None]
            if not present:
                assert g not in got
                continue
            want = np.quantile(np.array(present), [0.1, 0.5, 0.9])
            for i, w in enumerate(want):
                assert got[g][f"q{i}"] == pytest.approx(w, rel=1e-9, abs=1e-9)

    check()


def test_long_scoring_matches_wide_scoring(spark, sf001):
    from lotwise.operators.scoring import score_columns, score_long
    from lotwise.plans import anomalies as A
    from lotwise.sources.tables import Tables

    t = Tables.at(spark, sf001)
    bounds = A.fit_table_bounds(t, ["grn_items"])
    wide = score_columns(t["grn_items"], bounds, ["grn_item_id"]).collect()
    long = score_long(t["grn_items"], bounds, ["grn_item_id"]).collect()
    flags = {(r["grn_item_id"], r["feature"], r["strategy"]): r["anomaly"] for r in long}
    assert len(flags) == len(long) == len(wide) * len(bounds)
    for row in wide:
        for b in bounds:
            assert flags[(row["grn_item_id"], b.feature, b.strategy)] == row[f"{b.feature}_{b.strategy}_anomaly"]


def test_elapsed_time_ignores_the_session_time_zone(spark):
    from lotwise.functions.scalar import minutes_between, whole_hours, whole_minutes

    pairs = [("2026-03-08 01:30:00", "2026-03-08 03:30:00.250000"),   # across a spring-forward night
             ("2026-11-01 00:59:59", "2026-11-01 02:00:00"),
             ("2026-01-02 10:00:00", "2026-01-01 08:19:30")]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in pairs],
                               "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(minutes_between("a", "b"), whole_minutes("a", "b"), whole_hours("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(120.00416666666666, 120, 2), (60.016666666666666, 60, 1),
                                       (-1540.5, -1540, -25)]
