"""Tables in any storage and layout, streams that resume, and clock times."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from lotwise import jobs
from lotwise.operators.bounds import Bound
from lotwise.plans import anomalies as A
from lotwise.sources.tables import Tables, read_table


def counted(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["lot_cooking", "lot_grading_sessions", "grading_combined", "grn_item_anomalies"])
def test_same_rows_from_a_path_and_a_uri(spark, sf0001, name):
    job = getattr(jobs, name)
    assert counted(job(spark, sf0001)) == counted(job(spark, f"file://{os.path.abspath(sf0001)}"))


def test_optional_tables_are_looked_up(spark, sf0001):
    for root in (sf0001, f"file://{os.path.abspath(sf0001)}"):
        t = Tables.at(spark, root)
        assert "pp_cooking" in t and "pp_soaking_temperature" not in t and t.optional("suppliers") is None


def test_stream_goes_on_after_a_stop(spark, sf0001):
    root, run = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-run-")
    whole = read_table(spark, sf0001, "grn_items")
    whole.repartition(3).write.parquet(f"{root}/grn_items.parquet")  # a folder of part files
    first = jobs.streaming_grn_item_scoring(spark, root, run)
    assert counted(first) == counted(jobs.grn_item_anomalies(spark, root))
    shutil.copy(f"{sf0001}/grn_items.parquet", f"{root}/grn_items-late.parquet")
    assert jobs.streaming_grn_item_scoring(spark, root, run).count() == 2 * whole.count()


def test_changed_data_is_fitted_again(spark, sf0001):
    root = tempfile.mkdtemp(prefix="bounds-")
    table = read_table(spark, sf0001, "pp_soaking_lot")
    table.write.parquet(f"{root}/pp_soaking_lot.parquet")
    t, fits = Tables.at(spark, root), []

    def fit():
        fits.append(1)
        return [Bound("pp_soaking_lot", "count", "iqr", 1.5, True, 0.0, 1.0)]

    for _ in range(2):
        A.stored_bounds(t, "test", [root], ["pp_soaking_lot", "pp_soaking"], fit)
    assert len(fits) == 1
    table.write.mode("append").parquet(f"{root}/pp_soaking_lot.parquet")
    A.stored_bounds(t, "test", [root], ["pp_soaking_lot", "pp_soaking"], fit)
    assert len(fits) == 2


def test_alert_names_the_side_of_a_zero_bound(spark):
    bounds = [Bound("packing_yield_data", "pack_yield", s, 1.5, True, 0.0, 100.0) for s in ("iqr", "mad")]
    frame = spark.createDataFrame([(-5.0,), (150.0,), (50.0,)], "pack_yield double")
    report = A.score_with_agreement(frame, bounds, ["pack_yield"])
    alerts = {r["value"]: r for r in A.anomaly_alerts({"packing_yield_data": report}, bounds).collect()}
    assert set(alerts) == {-5.0, 150.0}
    assert "below the bound 0" in alerts[-5.0]["alert"] and alerts[-5.0]["bound"] is None
    assert "above the bound 100.0 by 50.0%" in alerts[150.0]["alert"]
