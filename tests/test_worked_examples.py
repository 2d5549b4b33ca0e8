"""Worked examples with hand-checked values: bounds, scoring, TOPSIS, one lot."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lotwise.operators.bounds import Bound, Rule, fit
from lotwise.operators.scoring import score_with_agreement
from lotwise.operators.topsis import Criterion, rank_topsis
from lotwise.plans import suppliers as P
from lotwise.plans import yields as Y
from tests.builders import one_lot

WEIGHTS = [10.0, 11.0, 12.0, 12.0, 13.0, 14.0, 15.0, 100.0, None]


def _bounds(spark, values, rules):
    df = spark.createDataFrame([(v,) for v in values], "weight double")
    return {(b.strategy, b.non_negative): b for b in fit({"t": df}, rules)}


def test_bounds_of_the_worked_column(spark):
    rules = [Rule("t", "weight", "iqr", 1.5), Rule("t", "weight", "mad", 3.5),
             Rule("t", "weight", "z_score", 3.0)]
    got = _bounds(spark, WEIGHTS, rules)
    assert got[("iqr", True)].lower == pytest.approx(8.0)
    assert got[("iqr", True)].upper == pytest.approx(18.0)
    assert got[("mad", True)].lower == pytest.approx(7.25)
    assert got[("mad", True)].upper == pytest.approx(17.75)
    assert got[("z_score", True)].lower == 0.0
    assert got[("z_score", True)].upper == pytest.approx(116.3810, abs=1e-4)
    free = _bounds(spark, WEIGHTS, [Rule("t", "weight", "z_score", 3.0, non_negative=False)])
    assert free[("z_score", False)].lower == pytest.approx(-69.6310, abs=1e-4)


def test_empty_and_constant_columns(spark):
    rules = [Rule("t", "weight", "iqr", 1.5), Rule("t", "weight", "mad", 3.5),
             Rule("t", "weight", "z_score", 3.0, non_negative=False)]
    empty = _bounds(spark, [None, None], rules)
    assert (empty[("iqr", True)].lower, empty[("iqr", True)].upper) == (0.0, None)
    assert (empty[("z_score", False)].lower, empty[("z_score", False)].upper) == (None, None)
    const = _bounds(spark, [5.0] * 7, rules)
    assert (const[("iqr", True)].lower, const[("iqr", True)].upper) == (5.0, 5.0)
    assert (const[("mad", True)].lower, const[("mad", True)].upper) == (5.0, 5.0)
    one = _bounds(spark, [4.0], rules)
    assert one[("z_score", False)].upper is None


SCORING = [
    (12.0, False, False, False, 0.0, "normal"),
    (None, False, False, False, 0.0, "normal"),
    (float("nan"), False, False, False, 0.0, "normal"),
    (18.0, False, True, False, 0.0, "slightly high weight"),
    (19.7, True, True, True, 9.4444, "high weight; slightly high weight"),
    (100.0, True, True, True, 455.5556, "very high weight"),
    (7.0, True, True, True, 3.4483, "low weight; slightly low weight"),
    (1.0, True, True, True, 86.2069, "very low weight"),
]


def test_scoring_flags_deviation_and_remarks(spark):
    bounds = [Bound("t", "weight", "iqr", 1.5, True, 8.0, 18.0),
              Bound("t", "weight", "mad", 3.5, True, 7.25, 17.75)]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(SCORING)], "i int, weight double")
    out = {r["i"]: r for r in score_with_agreement(df, bounds, ["weight"]).collect()}
    for i, (_, iqr, mad, final, dev, remarks) in enumerate(SCORING):
        r = out[i]
        assert (r["weight_iqr_anomaly"], r["weight_mad_anomaly"], r["weight_final_anomaly"]) == (iqr, mad, final)
        assert r["weight_deviation"] == pytest.approx(dev, abs=1e-4)
        assert r["weight_remarks"] == remarks


def test_a_zero_bound_is_left_out_of_the_deviation(spark):
    bounds = [Bound("t", "weight", "iqr", 1.5, True, 0.0, 18.0),
              Bound("t", "weight", "mad", 3.5, True, 0.0, 17.75)]
    df = spark.createDataFrame([(-5.0,)], "weight double")
    r = score_with_agreement(df, bounds, ["weight"]).first()
    assert r["weight_final_anomaly"] is True
    assert r["weight_deviation"] is None
    assert r["weight_remarks"] == "very low weight"


def test_topsis_ties_and_mean_imputation(spark):
    df = spark.createDataFrame([(1, 100.0, 10.0), (2, 200.0, 5.0), (3, 200.0, 5.0), (4, None, 20.0)],
                               "id int, qty double, delay double")
    crit = [Criterion("qty", "+", 3), Criterion("delay", "-", 1)]
    out = {r["id"]: r for r in rank_topsis(df, crit).collect()}
    expect = {1: (0.321526, 4.0), 2: (1.0, 1.5), 3: (1.0, 1.5), 4: (0.453300, 3.0)}
    for k, (c, rank) in expect.items():
        assert out[k]["relative_closeness"] == pytest.approx(c, abs=1e-6)
        assert out[k]["rank"] == rank
    assert out[4]["qty"] is None


def test_topsis_all_zero_criterion_contributes_nothing(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0), (2, 0.0, 2.0), (3, None, 3.0)], "id int, z double, q double")
    out = {r["id"]: r for r in rank_topsis(df, [Criterion("z", "+"), Criterion("q", "+")]).collect()}
    assert out[3]["relative_closeness"] == pytest.approx(1.0)
    assert out[1]["relative_closeness"] == pytest.approx(0.0)
    assert sum(r["rank"] for r in out.values()) == 6


def test_one_lot_receipt_to_grading(spark):
    t = one_lot(spark)
    r = Y.grn_grading_yield(t).first()
    assert (r["hl_weight"], round(r["grading_yield"], 4)) == (3469, 74.9728)
    r = Y.grn_grading_yield(t, tare="crates").first()
    assert (r["hl_weight"], round(r["grading_yield"], 4)) == (3181, 68.7498)
    assert r["grading_sale_orders"] == "SO1" and r["indent_yield"] == 0


def test_one_lot_soaking_and_packing(spark):
    t = one_lot(spark)
    rows = {r["grading_count"]: r for r in Y.soaking_yield(t, "2025-08-15 00:00:00").collect()}
    assert [rows[c]["grading_weight"] for c in (38, 47, 59, 74, 120)] == [850, 1760, 420, 142, 12]
    assert rows[38]["soaking_weight"] == 851
    assert round(rows[38]["soaking_yield"], 4) == 100.1176
    assert all(rows[c]["soaking_weight"] is None for c in (47, 59, 74, 120))
    p = Y.packing_yield(t).first()
    assert (p["soak_weight"], p["pak_wt"], p["pack_yield"], p["pack_sale_order"]) == (851.0, 720.0, 84.6, "DUMMY")


def test_one_lot_supplier_figures(spark):
    t = one_lot(spark)
    assert P.supplier_tenure(t, "2025-08-15 00:00:00").first()["farmer_service_period_in_months"] == 1
    assert round(P.lot_grading_count(t).first()["grading_count_per_kg"], 4) == 83.7756
    assert round(P.lot_grading_count_by_size(t).first()["grading_count_per_kg"], 4) == 105.0506
    m = P.supplier_metrics(t, "2025-08-15 00:00:00").first()
    assert m["avg_time_to_grn"] == 12 and m["total_actual_quantity"] == 4628
    assert m["avg_quantity_variance"] == 372 and m["abs_avg_count_variance_indent_grn"] == 6
    assert round(m["avg_count_variance_grn_grading"], 4) == 12.7756 and m["indent_count"] == 1


def test_closeness_is_bounded_and_ranks_sum(spark, sf001):
    from lotwise import jobs

    rows = jobs.procurement_ranking(spark, sf001).collect()
    n = len(rows)
    assert all(0.0 <= r["relative_closeness"] <= 1.0 for r in rows)
    assert math.isclose(sum(r["rank"] for r in rows), n * (n + 1) / 2)


def test_rescaling_a_criterion_keeps_closeness(spark):
    df = spark.createDataFrame([(1, 3.0, 7.0), (2, 5.0, 1.0), (3, 9.0, 4.0)], "id int, a double, b double")
    crit = [Criterion("a", "+", 2), Criterion("b", "-", 1)]
    base = {r["id"]: r["relative_closeness"] for r in rank_topsis(df, crit).collect()}
    scaled = df.withColumn("a", F.col("a") * 1000)
    again = {r["id"]: r["relative_closeness"] for r in rank_topsis(scaled, crit).collect()}
    assert all(math.isclose(base[k], again[k], rel_tol=1e-9) for k in base)


def test_cooking_set_points_join_the_soaking_frame_when_present(spark):
    from tests.builders import ts
    from lotwise.sources.tables import SCHEMAS, Tables
    from pyspark.sql import types as T

    t = one_lot(spark)
    frames = {name: t[name] for name in SCHEMAS if name in t}
    cooking = T.StructType([T.StructField(n, d) for n, d in [
        ("session_id", T.LongType()), ("cooking_temp", T.DoubleType()), ("chilling_temp", T.DoubleType()),
        ("created_at", T.TimestampNTZType())]])
    frames["pp_cooking"] = spark.createDataFrame([(8000, 85.0, 4.0, ts("2025-07-02 15:00:00"))], cooking)
    frames["pp_cooking_lot"] = spark.createDataFrame([(8000, "PL1", 38.0)],
                                                     "session_id long, lot_number string, count double")
    frames["pp_cooking_readings"] = spark.createDataFrame([(8000, 84.0)], "session_id long, temperature double")
    with_cooking = Tables.of(spark, frames)
    rows = {r["grading_count"]: r for r in Y.soaking_frame(with_cooking, "2025-08-15 00:00:00", cooking=True).collect()}
    assert (rows[38]["cooking_temp"], rows[38]["chilling_temp"]) == (85.0, 4.0)
    assert rows[47]["cooking_temp"] is None
    assert "cooking_temp" not in Y.soaking_frame(t, "2025-08-15 00:00:00", cooking=True).columns


def test_profiles_and_fits_skip_absent_tables(spark):
    from lotwise.plans import anomalies as A
    from lotwise.plans import profiling
    from lotwise.sources.tables import Tables

    t = one_lot(spark)
    only = Tables.of(spark, {"grn_items": t["grn_items"], "pp_grading": t["pp_grading"]})
    names = {r["table_name"] for r in profiling.column_summaries(only).collect()}
    assert names == {"grn_items", "pp_grading"}
    bounds = A.fit_table_bounds(only, A.SCORED_TABLES, since=None)
    assert {b.dataset for b in bounds} == {"grn_items", "pp_grading"}


def test_soaking_temperatures_join_the_combined_table_on_request(spark):
    from lotwise.plans.stages import soaking_combined
    from lotwise.sources.tables import SCHEMAS, Tables
    from tests.builders import frame, ts

    t = one_lot(spark)
    frames = {name: t[name] for name in SCHEMAS if name in t}
    frames["pp_soaking_lot"] = frame(spark, "pp_soaking_lot", [
        {"session_id": 7000, "lot_number": "PL1", "grading_lot_id": 5000, "count": 38.0}])
    frames["pp_soaking_temperature"] = frame(spark, "pp_soaking_temperature", [
        {"session_id": 7000, "tub_number": 1, "temperature": 3.5, "epoch_date": ts("2025-07-02 12:30:00")},
        {"session_id": 7000, "tub_number": 1, "temperature": 4.0, "epoch_date": ts("2025-07-02 13:30:00")}])
    with_temp = Tables.of(spark, frames)
    plain = soaking_combined(with_temp)
    joined = soaking_combined(with_temp, with_temperature=True)
    assert "soaking_temperature" not in plain.columns and plain.count() == 1
    assert sorted(r["soaking_temperature"] for r in joined.collect()) == [3.5, 4.0]
