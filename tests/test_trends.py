"""Monthly bounds, scale drift, cooking anomalies, causes and the supplier front against plain versions."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise import jobs
from lotwise.operators.pareto import front, unbeaten
from lotwise.plans import monthly, scales
from lotwise.plans.anomalies import FIT_SINCE
from lotwise.plans.suppliers import SUPPLIER_CRITERIA
from lotwise.sources.sinks import read_latest
from lotwise.sources.tables import Tables


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def near(found, values, p):
    """Whether a quantile's rank is within one percent of the exact one, and one place."""
    held, wanted = np.sort(values), p * (len(values) - 1)
    room = 0.01 * len(values) + 1
    return held[max(0, int(np.floor(wanted - room)))] <= found + 1e-9 and found - 1e-9 <= held[min(len(held) - 1, int(np.ceil(wanted + room)))]


def test_monthly_bounds_follow_from_summaries(spark, sf001, tmp_path):
    whole = {tuple(r[:4]): tuple(r[4:]) for r in jobs.monthly_threshold_update(spark, sf001, str(tmp_path / "whole")).collect()}
    readings = table(sf001, "pp_grading_readings")
    readings = readings[readings["created_at"] > FIT_SINCE]
    for (dataset, feature, strategy, month), (low, high, n) in whole.items():
        if dataset == "pp_grading_readings":
            held = readings.loc[readings["created_at"] < pd.Timestamp(month) + pd.DateOffset(months=1), feature].dropna().to_numpy(float)
            assert n == len(held)
            if strategy == "z_score":
                assert (low, high) == pytest.approx((max(0, held.mean() - 3 * held.std(ddof=1)), held.mean() + 3 * held.std(ddof=1)))
            elif strategy == "iqr" and low > 0:
                q1, q3 = (5 * low + 3 * high) / 8, (3 * low + 5 * high) / 8
                assert near(q1, held, 0.25) and near(q3, held, 0.75)
            elif strategy == "mad" and low > 0:
                assert near((low + high) / 2, held, 0.5) and near((high - low) / 7, np.abs(held - np.median(held)), 0.5)
    # Months loaded one by one, one of them twice, give the same numbers of values.
    t, store = Tables.at(spark, sf001), str(tmp_path / "single")
    for month in ("2025-06-01", "2025-07-01", "2025-06-01"):
        monthly.store_summaries(t, store, month)
    single = monthly.monthly_bounds(t, store).collect()
    assert {tuple(r[:4]) for r in single} == {k for k in whole if str(k[3]) < "2025-08-01"}
    assert all(r["fitted_values"] == whole[tuple(r[:4])][2] for r in single)


def plain_drift(readings):
    readings = readings[readings["weight"].notna() & (readings["crates"] > 0)].assign(x=lambda r: r["weight"] / r["crates"])
    out = []
    for place, rows in readings.groupby("location_id"):
        s = rows.groupby("session_id").agg(x=("x", "median"), at=("epoch_date", "min")).reset_index()
        gap = (s["x"] - s["x"].median()).abs()
        s = s[gap <= 3.5 * gap.median()].sort_values(["at", "session_id"])
        mean, spread = s["x"].mean(), s["x"].std()
        z, last = mean, None
        for x, at in zip(s["x"], s["at"]):
            z = 0.2 * x + 0.8 * z
            way = "high" if z - mean - spread > 1e-9 else "low" if mean - spread - z > 1e-9 else None
            if way and way == last:
                out[-1][3:] = [at, out[-1][4] + 1, out[-1][5] + x - mean]
            elif way:
                out.append([place, way, at, at, 1, x - mean])
            last = way
    return sorted((p, w, a, b, n, round(shift / n, 7)) for p, w, a, b, n, shift in out)


def test_scale_drift_equals_plain_version(spark, sf001):
    # Invented weighings of three scales; the second one reads too high for two months.
    rng, start = np.random.default_rng(4), pd.Timestamp("2025-01-01")
    rows = []
    for session in range(900):
        at, place = start + pd.Timedelta(hours=int(rng.integers(0, 24 * 300))), "ABC"[session % 3]
        drift = 3.0 if place == "B" and 3 <= at.month <= 4 else 0.0
        for _ in range(3):
            crates = int(rng.integers(0, 5))
            rows.append((session, place, (at + pd.Timedelta(seconds=int(rng.integers(0, 99)))).to_pydatetime(),
                         None if rng.random() < 0.05 else crates * float(rng.normal(20 + drift, 1)), crates))
    df = spark.createDataFrame(rows, "session_id long, location_id string, epoch_date timestamp_ntz, weight double, crates int")
    names = ("location_id", "direction", "started_at", "ended_at", "sessions", "mean_shift")

    def found(readings):
        return sorted((*r[:5], round(r[5], 7)) for r in scales.scale_drift(Tables.of(spark, {"pp_grading_readings": readings})).select(*names).collect())

    wanted = plain_drift(df.toPandas())
    assert found(df.repartition(5)) == wanted and any(r[:2] == ("B", "high") and r[4] > 20 for r in wanted)
    readings = spark.read.parquet(os.path.join(sf001, "pp_grading_readings.parquet"))
    assert found(readings) == plain_drift(readings.toPandas())


def plain_bounds(values, strategy):
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    middle, width = {"iqr": ((q1 + q3) / 2, 2 * (q3 - q1)), "mad": (median, 3.5 * np.median(np.abs(values - median))),
                     "z_score": (values.mean(), 3 * values.std(ddof=1))}[strategy]
    return max(0.0, middle - width), middle + width


def test_cooking_grade_anomalies_equal_plain_version(spark, sf001, tmp_path):
    store = str(tmp_path / "thresholds")
    jobs.feature_threshold_fit(spark, sf001, store)
    found = jobs.cooking_grade_anomalies(spark, sf001, store)
    cooking = table(sf001, "pp_cooking")
    lots = pd.DataFrame([{"session_id": s, **lot} for s, own in zip(cooking["session_id"], cooking["lots"]) for lot in (own if own is not None else [])])
    frames = {"pp_grading_grades": table(sf001, "pp_grading_grades"), "pp_cooking": cooking, "pp_cooking_lot": lots,
              "pp_cooking_readings": table(sf001, "pp_cooking_readings")}
    features = [("pp_grading_grades", "count", "mad"), ("pp_grading_grades", "uniformity_ratio", "mad"), ("pp_cooking", "cooking_temp", "z_score"),
                ("pp_cooking", "chilling_temp", "z_score"), ("pp_cooking_lot", "count", "mad"), ("pp_cooking_readings", "temperature", "mad"),
                ("pp_cooking_readings", "temperature_type", "mad"), ("pp_cooking_readings", "temperature_fault", "mad")]
    wanted = defaultdict(int)
    for name, feature, second in features:
        rows = frames[name].dropna(subset=[feature])
        recent = rows.loc[pd.to_datetime(rows["created_at"]) > FIT_SINCE, feature].to_numpy(float)
        bounds = {s: plain_bounds(recent, s) for s in ("iqr", second)}
        for session, value in zip(rows["session_id"], rows[feature].astype(float)):
            flags = tuple(sorted(s for s, (low, high) in bounds.items() if value < low or value > high))
            if flags:
                wanted[name, feature, session, value, flags, len(flags) == 2] += 1
    rows = defaultdict(int)
    for r in found.collect():
        rows[r["dataset"], r["feature"], r["session_id"], r["value"], tuple(r["flagged_by"]), r["final_anomaly"]] += 1
    assert rows == wanted
    stored = {r["dataset"] for r in read_latest(spark, store).collect()}
    assert {"grn_items", "pp_packing", *frames} <= stored


def test_set_points_split_the_soaking_yield(spark, sf001):
    rows = jobs.yield_by_cooking_set_points(spark, sf001).toPandas()
    yields = jobs.soaking_yield(spark, sf001).toPandas()
    cooking = table(sf001, "pp_cooking")
    cooking = cooking[(cooking["created_at"] >= "2026-05-01") & cooking["session_id"].isin(table(sf001, "pp_cooking_readings")["session_id"])]
    pairs = defaultdict(set)
    for a, b, lots in zip(cooking["cooking_temp"], cooking["chilling_temp"], cooking["lots"]):
        for lot in lots if lots is not None else []:
            pairs[lot["lot_number"], lot["count"]].add((None if pd.isna(a) else a, None if pd.isna(b) else b))
    wanted = defaultdict(list)
    for lot, count, value in zip(yields["lot_name"], yields["grading_count"], yields["soaking_yield"]):
        for pair in pairs.get((lot, count), [None]):
            wanted[pair is not None, *(pair or (None, None))].append((lot, value))
    assert len(rows) == len(wanted) > 1
    for r in rows.itertuples():
        own = wanted[r.cooked, None if pd.isna(r.cooking_temp) else r.cooking_temp, None if pd.isna(r.chilling_temp) else r.chilling_temp]
        assert (r.yield_rows, r.lots) == (len(own), len({lot for lot, _ in own}))
        known = [v for _, v in own if not pd.isna(v)]
        assert (r.avg_soaking_yield == pytest.approx(np.mean(known))) if known else pd.isna(r.avg_soaking_yield)


def test_causes_cover_all_cases(spark, sf001):
    rows = jobs.unusual_yield_causes(spark, sf001).toPandas()
    lines, sessions = table(sf001, "grn_items"), table(sf001, "pp_grading")
    pairs = lines.merge(sessions, left_on="plant_lot_number", right_on="lot_name", suffixes=("", "_s"))
    weighed = table(sf001, "pp_grading_readings").groupby("session_id").agg(w=("weight", lambda v: v.sum(min_count=1)), n=("crates", "count"))
    pairs = pairs.merge(weighed, left_on="session_id", right_index=True)
    pairs["y"] = (pairs["w"] - pairs["crate_weight"] * pairs["n"]) / pairs["quantity"].replace(0, np.nan) * 100
    pairs = pairs.dropna(subset=["y"])
    assert set(rows.groupby("factor")["cases"].sum()) == {len(pairs)}
    by_month = pairs.groupby(pairs["created_at"].dt.strftime("%Y-%m"))["y"].agg(["size", "mean"])
    months = rows[rows["factor"] == "month"].set_index("value")
    assert months["cases"].to_dict() == by_month["size"].to_dict()
    assert months["avg_yield"].to_dict() == pytest.approx(by_month["mean"].to_dict())
    odd = rows["low_cases"] + rows["high_cases"]
    share = odd[rows["factor"] == "plant"].sum() / len(pairs)
    assert share > 0 and np.allclose(rows["lift"], odd / rows["cases"] / share)


def plain_front(points):
    return [i for i, p in enumerate(points) if not any((q >= p).all() and (q > p).any() for q in points)]


def test_front_equals_all_pairs():
    rng = np.random.default_rng(1)
    for size, width, values in ((0, 2, 3), (1, 1, 2), (60, 2, 5), (80, 3, 4), (120, 4, 50)):
        points = rng.integers(0, values, (size, width)).astype(float)
        assert front(points).tolist() == plain_front(points)


def test_unbeaten_suppliers_equal_all_pairs(spark, sf001):
    metrics = jobs.supplier_metrics(spark, sf001).toPandas()
    signs = {c.name: 1 if c.impact == "+" else -1 for c in SUPPLIER_CRITERIA}
    points = np.stack([(metrics[c].astype(float).fillna(metrics[c].astype(float).mean()) * s).round(9) for c, s in signs.items()], 1)
    assert sorted(r["farmer"] for r in jobs.unbeaten_suppliers(spark, sf001).collect()) == sorted(metrics["farmer"].iloc[plain_front(points)])


def test_equal_rows_and_missing_criteria(spark):
    df = spark.createDataFrame([(1, 5.0, None, None), (2, 5.0, None, None), (3, 4.0, 1.0, None), (4, 9.0, 3.0, None)],
                               "id long, a double, b double, c double")
    assert sorted(r["id"] for r in unbeaten(df, {"a": "+", "b": "-", "c": "+"}, parts=3, merge=2).collect()) == [1, 2, 3, 4]
    assert sorted(r["id"] for r in unbeaten(df, {"a": "+", "b": "+"}).collect()) == [4]
    assert unbeaten(df, {"c": "+"}).count() == 4 and unbeaten(df.limit(0), {"a": "+"}).count() == 0
    assert unbeaten(df.withColumn("a", F.lit(1)), {"a": "+"}).count() == 4
