"""Every query on the small copy of the tables with nulls, repeated rows and
repeated keys; report interfaces; the reading forest on real readings."""

from __future__ import annotations

import glob
import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotwise import jobs
from lotwise.plans import anomalies as A
from lotwise.plans import yields
from lotwise.sources.sinks import read_history
from lotwise.sources.tables import Tables

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_")
              and f.__annotations__.get("return") == "DataFrame")


def _odd() -> str:
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    return root


@pytest.mark.parametrize("name", JOBS)
def test_query_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, _odd())
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


def test_yield_report_rejects_unknown_and_cooking_stages(spark, sf0001):
    t = Tables.at(spark, sf0001)
    for stage in ("cooking_yield_data", "no_such_stage"):
        with pytest.raises(ValueError):
            A.yield_report(t, stage, [], jobs.AS_OF)


def test_report_files_have_headers_and_clean_records(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    jobs.packing_yield_anomalies(spark, sf001, out=out)
    assert sorted(os.listdir(out)) == sorted(A.R.YIELD_STAGES)
    csv_dir = os.path.join(out, "packing_yield_data", "csv")
    first = sorted(glob.glob(os.path.join(csv_dir, "part-*")))[0]
    with open(first) as fh:
        assert fh.readline().startswith("unit_id,soak_sale_order")
    records = spark.read.json(os.path.join(out, "packing_yield_data", "json"))
    assert records.count() == spark.read.option("header", True).csv(csv_dir).count()


def test_reading_forest_labels_about_one_percent(spark, sf001):
    df = jobs.grading_reading_forest(spark, sf001)
    readings = Tables.at(spark, sf001)["pp_grading_readings"]
    assert df.count() == readings.count()
    labelled = df.where(F.col("label").isNotNull())
    share = labelled.where(F.col("label") == -1).count() / labelled.count()
    assert 0.005 <= share <= 0.02
    assert labelled.where((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") > 1)).count() == 0
    median = readings.agg(F.median("weight")).first()[0]
    heavy = readings.select("session_id", "sequence_number", (F.col("weight") > 5 * median).alias("heavy"))
    means = {r["heavy"]: r["s"] for r in df.join(heavy, ["session_id", "sequence_number"])
             .groupBy("heavy").agg(F.avg("anomaly_score").alias("s")).collect()}
    assert means[True] > means[False]


def test_every_run_appends_a_ranking_snapshot(spark, sf0001, sf001):
    history = tempfile.mkdtemp(prefix="ranking-history-", dir="/tmp")
    small = jobs.ranking_snapshot(spark, sf0001, history=history).collect()
    large = jobs.ranking_snapshot(spark, sf001, history=history, run_id="first").collect()
    again = jobs.ranking_snapshot(spark, sf001, history=history, run_id="first").collect()
    assert sorted(r["id"] for r in large) == sorted(r["id"] for r in again)
    assert len({r["created_at"] for r in large}) == 1
    assert len({r["id"] for r in large}) == len(large) == jobs.supplier_ranking(spark, sf001).count()
    assert len(small) == jobs.supplier_ranking(spark, sf0001).count()
    assert read_history(spark, history).count() == len(small) + len(large)


@pytest.mark.parametrize("frame", [yields.grn_grading_frame, lambda t: yields.soaking_frame(t, jobs.AS_OF), yields.packing_frame])
def test_growing_tables_are_joined_by_shuffle(spark, sf0001, capsys, frame):
    rows = frame(Tables.at(spark, sf0001))
    rows.collect()
    rows.explain()  # as it ran
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan  # a broadcast gathers the table in Spark's driver
