"""Streams of overdue soaks and grading yields: deliveries in any order and size, and
restarts, end with what the whole tables give."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.plans.yields import receipt_grading
from lotwise.sources.tables import Tables
from lotwise.streaming import grading_yield


def deliver(df, folder, name, part):
    """Put rows into a new file of a table that is read as a stream."""
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}-{part}.parquet"))


@pytest.mark.parametrize("order", [("grn_items", "pp_grading_readings", "pp_grading"), ("pp_grading", "grn_items", "pp_grading_readings")])
def test_streamed_yield_equals_the_tables(spark, sf0001, tmp_path, order):
    t, folder, run = Tables.at(spark, sf0001), str(tmp_path / "in"), str(tmp_path / "run")
    for name in order:  # an empty first file of each, as all three are read from the start
        deliver(t[name].limit(0), folder, name, "start")
    for part in range(2):
        for name in order:
            deliver(t[name].where(F.pmod(F.xxhash64("created_at"), F.lit(2)) == part), folder, name, part)
        for query in grading_yield.start_yield(spark, folder, run):
            query.awaitTermination()
    found = grading_yield.current_yield(spark, run)
    wanted = receipt_grading(t).select("grn_item_id", "session_id", F.col("lot_name").alias("plant_lot_number"), "hl_weight", "grading_yield")
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).count() == 0
