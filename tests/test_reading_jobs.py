"""Weight intake, bounds replayed by month, joint outliers and the packing stream, on rows
made for the test."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from lotwise import jobs
from lotwise.operators.bounds import Rule
from lotwise.operators.mahalanobis import chi_square_quantile, distances
from lotwise.plans import backtest, intake
from lotwise.sources.sinks import read_latest
from lotwise.sources.tables import Tables, read_table
from tests.builders import frame, ts

NAN = float("nan")


def readings(spark, rows):
    """Tables with the given grading readings of sessions 1 and 2; soaking and packing have none."""
    names = ("pp_soaking_readings", "pp_packing_master_readings", "pp_soaking", "pp_packing")
    return Tables.of(spark, {n: frame(spark, n, []) for n in names} | {
        "pp_grading": frame(spark, "pp_grading", [{"session_id": 1}, {"session_id": 2}, {"session_id": None}]),
        "pp_grading_readings": frame(spark, "pp_grading_readings", rows)})


def test_intake_sorts_readings(spark):
    rows = [{"session_id": 1, "weight": 5.0}, {"session_id": 1, "weight": 5.0, "location_name": "Line"},
            {"session_id": 1, "weight": 5.0, "location_name": "line"}, {"session_id": 2, "weight": 0.0, "crates": 0},
            {"session_id": 2, "weight": NAN}, {"session_id": 2}, {"session_id": 1, "weight": -1.0},
            {"session_id": 9, "weight": -1.0}, {"weight": 1.0}]
    store = tempfile.mkdtemp(prefix="intake-")
    for deliveries in (1, 2):
        found = intake.load_weight_readings(readings(spark, rows * deliveries), store).collect()
        assert len(found) == len(rows) and {r["copies"] for r in found} == {deliveries}
        assert sorted(r["reject_reason"] or "" for r in found) == [""] * 4 + ["negative weight"] + ["no session"] * 2 + ["no weight"] * 2
        assert read_latest(spark, f"{store}/clean").count() == 4
        set_aside = read_latest(spark, f"{store}/quarantine")
        assert set_aside.count() == 5 and {"bin_number", "tub_number", "weight_limit"} < set(set_aside.columns)


def test_copies_add_up_to_all_rows(spark, sf0001):
    found = jobs.weight_reading_intake(spark, sf0001, tempfile.mkdtemp(prefix="intake-"))
    total = sum(read_table(spark, sf0001, table).count() for _, table, _ in intake.READINGS)
    assert found.groupBy().sum("copies").first()[0] == total


def test_backtest_fits_on_earlier_months_only(spark, monkeypatch):
    monkeypatch.setattr(backtest, "TABLE_RULES", [
        Rule("pp_grading_readings", "weight", s, k) for s, k in (("iqr", 1.5), ("mad", 3.5), ("z_score", 3.0))])
    monkeypatch.setattr(backtest, "SCORED_TABLES", ("pp_grading_readings",))
    by_month = {"2025-01": [10.0], "2025-02": [12.0, 11.0, None, 90.0], "2025-04": [11.0, 11.0, -5.0, 300.0, NAN]}

    def replay(months):
        rows = [{"weight": w, "created_at": ts(f"{m}-01 00:00:00")} for m in months for w in by_month[m]]
        return {(str(r["month"])[:7], r["strategy"]): r for r in backtest.threshold_backtest(readings(spark, rows)).collect()}

    found = replay(by_month)
    assert len(found) == 6  # the first month has nothing before it
    one = found["2025-02", "z_score"]
    assert (one["lower_bound"], one["upper_bound"], one["fitted_values"], one["scored_values"]) == (0.0, None, 1, 3)
    assert found["2025-02", "iqr"]["flagged_values"] == 3
    past = np.array([10.0, 12.0, 11.0, 90.0])
    q1, middle, q3 = np.quantile(past, [0.25, 0.5, 0.75])
    spread = np.median(np.abs(past - middle))
    expected = {"iqr": (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), "mad": (middle - 3.5 * spread, middle + 3.5 * spread),
                "z_score": (past.mean() - 3 * past.std(ddof=1), past.mean() + 3 * past.std(ddof=1))}
    for strategy, (low, high) in expected.items():
        row = found["2025-04", strategy]
        assert (row["lower_bound"], row["upper_bound"]) == pytest.approx((max(low, 0.0), high))
        assert (row["scored_values"], row["flagged_values"], row["flagged_share"]) == (4, 2, 0.5)
    # Later rows do not change an earlier month.
    assert replay(["2025-01", "2025-02"])["2025-02", "mad"] == found["2025-02", "mad"]


def test_distances_match_the_inverse_covariance(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(50, 4, 400), rng.normal(0, 1, 400)
    data = np.column_stack((a, 2 * a + b, np.full(400, 7.0), a * 1000 - 3))  # the last two add nothing
    data[0, :2] = a.mean() + 8, 2 * a.mean() - 16  # ordinary one by one
    data[0, 3] = data[0, 0] * 1000 - 3
    names = ["a", "b", "c", "d"]
    rows = [tuple(map(float, r)) for r in data]

    def run(rows):
        df = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1.0), (NAN, 1.0, 1.0, 1.0)], ", ".join(f"{n} double" for n in names))
        return {tuple(r["measures"]): r for r in distances({"t": df}, {"t": names}).collect()}

    found = run(rows)
    centred = data[:, :2] - data[:, :2].mean(0)
    wanted = np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(data[:, :2].T)), centred))
    assert [found[r]["distance"] for r in rows] == pytest.approx(wanted.tolist(), rel=1e-6)
    assert len(found) == 400 and found[rows[0]]["outlier"]
    assert [found[r]["outlier"] for r in rows] == (wanted ** 2 > 13.8155).tolist()
    grams = run([(r[0] * 1000, *r[1:]) for r in rows])  # another unit
    assert [grams[r[0] * 1000, *r[1:]]["distance"] for r in rows] == pytest.approx(wanted.tolist(), rel=1e-6)


def test_distances_without_spread(spark):
    df = spark.createDataFrame([(0.1, 2)] * 3, "a double, b int")
    found = distances({"same": df, "one": df.limit(1), "none": df.where("b = 0")}, dict.fromkeys(("same", "one", "none"), ["a", "b"]))
    assert sorted((r["dataset"], r["distance"], r["outlier"]) for r in found.collect()) == [
        ("one", 0.0, False), *[("same", 0.0, False)] * 3]


def test_chi_square_quantiles():
    # Values from published tables.
    for degrees, value in ((1, 10.828), (2, 13.816), (3, 16.266), (6, 22.458), (7, 24.322)):
        assert chi_square_quantile(0.999, degrees) == pytest.approx(value, abs=1e-3)


def test_packing_stream_counts_each_carton_once(spark):
    root, run = tempfile.mkdtemp(prefix="cartons-"), tempfile.mkdtemp(prefix="cartons-run-")

    def deliver(number, *rows):
        names = ("session_id", "unit_id", "sequence_number", "weight", "weight_limit", "created_at")
        frame(spark, "pp_packing_master_readings", [dict(zip(names, (*r[:-1], ts(r[-1])))) for r in rows]).write.parquet(
            f"{root}/pp_packing_master_readings-{number}.parquet")
        return {(r["unit_id"], str(r["hour"])): (r["cartons"], r["weight"], r["light_cartons"])
                for r in jobs.streaming_packing_output(spark, root, run).collect()}

    first = [(1, "U", 1, 9.0, 10.0, "2026-03-08 02:59:59.999999"), (1, "U", 2, None, 10.0, "2026-03-08 02:00:00"),
             (1, "V", 1, None, None, "2026-03-08 02:10:00"), (1, None, 1, 5.0, None, "2026-03-08 03:00:00")]
    expected = {("U", "2026-03-08 02:00:00"): (2, 9.0, 1), ("V", "2026-03-08 02:00:00"): (1, None, 0),
                (None, "2026-03-08 03:00:00"): (1, 5.0, 0)}
    assert deliver(1, *first, first[0]) == expected
    assert deliver(2, *first) == expected  # the same cartons again
    late = (1, "U", 3, 11.0, 10.0, "2024-01-01 00:30:00")
    more = (1, "U", 4, 11.0, 10.0, "2026-03-08 02:30:00")
    assert deliver(3, late, more, first[2]) == expected | {("U", "2024-01-01 00:00:00"): (1, 11.0, 0),
                                                          ("U", "2026-03-08 02:00:00"): (3, 20.0, 1)}


def test_backtest_looks_at_few_values_again(spark, monkeypatch):
    monkeypatch.setattr(backtest, "TABLE_RULES", [Rule("pp_grading_readings", "weight", s, k) for s, k in (("iqr", 1.5), ("mad", 3.5))])
    monkeypatch.setattr(backtest, "SCORED_TABLES", ("pp_grading_readings",))
    weights = np.random.default_rng(4).normal(50, 9, (12, 400))
    rows = [{"weight": float(w), "created_at": ts(f"2025-{m + 1:02}-03 00:00:00")} for m, month in enumerate(weights) for w in month]
    ranges, select = [], backtest._selected
    monkeypatch.setattr(backtest, "_selected", lambda counts, wanted: ranges.extend(wanted) or select(counts, wanted))
    found = {(r["month"].month, r["strategy"]): r for r in backtest.threshold_backtest(readings(spark, rows)).collect()}
    assert len(found) == 22
    for m in range(2, 13):
        past = weights[:m - 1].ravel()
        q1, middle, q3 = np.quantile(past, [0.25, 0.5, 0.75])
        assert found[m, "iqr"]["upper_bound"] == pytest.approx(q3 + 1.5 * (q3 - q1), rel=1e-12)
        assert found[m, "mad"]["upper_bound"] == pytest.approx(middle + 3.5 * np.median(np.abs(past - middle)), rel=1e-12)
    # 11 months with four quantiles each; a month's fit looks at a few of the 200 ranges, not at all earlier values.
    assert 44 <= len(ranges) <= 44 * 6
