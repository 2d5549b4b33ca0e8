"""Properties: row order and partitioning change no result; the agreement flag
implies every strategy's flag; plans keep Python out and push filters down."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotwise import jobs
from lotwise.plans import anomalies as A
from lotwise.plans import rules as R
from lotwise.plans import suppliers as P
from lotwise.plans import yields as Y
from lotwise.sources.tables import PLANT_TABLES, Tables
from tests.compare import spark_rows


def _shuffled(spark, root: str) -> Tables:
    t = Tables.at(spark, root)
    return Tables.of(spark, {n: t[n].orderBy(F.rand(3)).repartition(5) for n in PLANT_TABLES})


@pytest.mark.parametrize("build", [
    lambda t: Y.grn_grading_yield(t),
    lambda t: Y.soaking_yield(t, jobs.AS_OF),
    lambda t: Y.packing_yield(t),
    lambda t: P.supplier_metrics(t, jobs.AS_OF),
    lambda t: P.procurement_scorecard(t),
])
def test_row_order_and_partitioning_change_nothing(spark, build):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    assert spark_rows(build(Tables.at(spark, root))) == spark_rows(build(_shuffled(spark, root)))


def test_agreement_flag_implies_each_strategy(spark, sf001):
    t = Tables.at(spark, sf001)
    bounds = A.fit_yield_bounds(t, jobs.AS_OF, ["packing_yield_data"])
    report = A.yield_report(t, "packing_yield_data", bounds, jobs.AS_OF)
    for f in R.features_of(R.YIELD_RULES, "packing_yield_data"):
        bad = report.where(F.col(f"{f}_final_anomaly")
                           & ~(F.col(f"{f}_iqr_anomaly") & F.col(f"{f}_mad_anomaly")))
        assert bad.count() == 0
        normal = report.where(~F.col(f"{f}_iqr_anomaly") & ~F.col(f"{f}_mad_anomaly"))
        assert normal.where(F.col(f"{f}_remarks") != "normal").count() == 0


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["grn_grading_yield", "soaking_yield", "packing_yield", "supplier_metrics",
                                  "lot_yield", "lot_context", "grading_reading_anomalies",
                                  "procurement_scorecard", "column_summaries"])
def test_no_python_in_plans(spark, sf0001, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_fit_window_and_column_pruning_reach_the_scan(spark, sf0001, capsys):
    t = Tables.at(spark, sf0001)
    frame = A.stage_frames(t, ["pp_grading_readings"])["pp_grading_readings"].select("weight")
    plan = _plan(frame, capsys)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in plan
    assert "ReadSchema: struct<weight:double,created_at:timestamp_ntz>" in plan


def test_session_time_zone_changes_nothing(spark, sf001):
    names = ["yield_rows_by_date_operator", "supplier_metrics", "soaking_yield", "last_month_scorecard"]
    base = {n: spark_rows(getattr(jobs, n)(spark, sf001)) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert spark_rows(getattr(jobs, n)(spark, sf001)) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
