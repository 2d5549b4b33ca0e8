"""Weight traced first in, first out, and the cooking before each packing session, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotwise.operators import fifo
from lotwise.operators.asof import with_latest_before
from lotwise.plans import tracing
from lotwise.plans.yields import packing_sessions
from lotwise.sources.tables import Tables

START = dt.datetime(2025, 1, 1)


def plain_allocation(stock, demand, days):
    """Take kilogram by kilogram from the oldest stock that is left and fresh."""
    left = {(key, at, i): amount for key, i, at, amount in stock if key and at}
    out = defaultdict(float)
    for key, i, at, amount in sorted(demand, key=lambda d: (d[2] or START, d[1])):
        if key and at:
            for k in sorted(k for k in left if k[0] == key and at - dt.timedelta(days=days) <= k[1] <= at):
                used = min(left[k], amount)
                left[k] -= used
                amount -= used
                out[i, k[2]] += used
        out[i, None] += amount
    return {k: round(v, 6) for k, v in out.items() if v > 1e-9}


@pytest.mark.parametrize("seed", range(4))
def test_allocation_equals_plain_version(spark, monkeypatch, seed):
    monkeypatch.setattr(fifo, "CELL", 40 * fifo.PARTS)
    rng = random.Random(seed)

    def rows(n, most):
        return [(rng.choice(["a", "a", "b", None]), i, START + dt.timedelta(hours=rng.randint(0, 24 * 100)) if rng.random() > 0.03 else None,
                 round(rng.uniform(0, most), 3)) for i in range(n)]

    stock, demand = rows(150, 90), rows(200, [60, 120, 20, 90][seed])
    schema = "key string, id long, at timestamp_ntz, amount double"
    found = fifo.allocated(spark.createDataFrame(stock, schema), spark.createDataFrame(demand, schema).repartition(3), ["key"], 7)
    assert {(r["id"], r["stock_id"]): round(r["amount"], 6) for r in found.collect()} == plain_allocation(stock, demand, 7)


def test_packed_weight_adds_up(spark, sf001):
    t = Tables.at(spark, sf001)
    shares = tracing.packed_weight_by_lot(t)
    assert shares.groupBy("session_id", "lot_number").count().where("count > 1").count() == 0
    both = shares.groupBy("session_id").agg(F.sum("kg").alias("kg")).join(
        packing_sessions(t).where("packed_kg > 0").select("session_id", "packed_kg"), "session_id", "full")
    assert both.where("kg is null or packed_kg is null or abs(kg - packed_kg) > 1e-6").count() == 0
    # Later sessions change no earlier row.
    until = "2026-01-01"
    before = Tables.of(spark, {n: t[n].where(F.col("created_at") < until) if n == "pp_packing" else t[n] for n in
                               ("pp_packing", "pp_packing_master_readings", "pp_packing_reading", "pp_soaking", "pp_soaking_lot",
                                "pp_soaking_readings")})
    earlier = {(r[0], r[1]): round(r[2], 6) for r in tracing.packed_weight_by_lot(before).collect()}
    whole = {(r[0], r[1]): round(r[2], 6) for r in shares.collect()}
    assert earlier and all(whole[k] == v for k, v in earlier.items())


def test_ledger_holds_all_packed_weight(spark, sf001):
    t = Tables.at(spark, sf001)
    lots = tracing.lot_ledger(t)
    unnamed = tracing.packed_weight_by_lot(t).where("lot_number is null").agg(F.sum("kg")).first()[0]
    packed = packing_sessions(t).where("packed_kg > 0").agg(F.sum("packed_kg")).first()[0]
    assert abs(lots.agg(F.sum("packed_kg")).first()[0] + unnamed - packed) < 1e-3
    assert lots.count() == lots.select("lot_number").distinct().count()
    assert lots.where("lot_number <> upper(trim(lot_number))").count() == 0


def test_latest_event_equals_plain_search(spark):
    rng = random.Random(2)

    def rows(n):
        return [(rng.choice(["a", "b", None]), i, START + dt.timedelta(hours=rng.randint(0, 900)) if rng.random() > 0.05 else None)
                for i in range(n)]

    events, asked = rows(120), rows(300)
    schema = "key string, id long, at timestamp_ntz"
    found = with_latest_before(spark.createDataFrame(asked, schema), spark.createDataFrame(events, schema), ["key"], 3).collect()
    assert len(found) == len(asked)
    by = {i: (key, at) for key, i, at in asked}
    for r in found:
        key, at = by[r["id"]]
        fits = [(when, i) for k, i, when in events if k and k == key and when and at and dt.timedelta() <= at - when <= dt.timedelta(days=3)]
        assert (r["event"] and r["event"]["id"]) == (max(fits)[1] if fits else None)
