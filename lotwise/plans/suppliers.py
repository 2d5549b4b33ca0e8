"""Supplier (farmer) metrics, scorecards and rankings.

Receipt lines are joined to their indent lines, receipts and grading, then
aggregated per farmer. One farmer may hold a large share of all lines, so
every per-farmer aggregate is one that Spark combines map-side (sums, counts,
means, minima); distinct counts are planned by Spark as a two-level
aggregation on (farmer, value) first, which spreads a large farmer over many
tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.scalar import (KG_TO_LB, months_before, ratio, ts_literal, whole_hours,
                                      whole_months)
from lotwise.operators.pareto import unbeaten
from lotwise.operators.topsis import Criterion, rank_topsis
from lotwise.plans.yields import receipt_grading
from lotwise.sources.tables import Tables

# Supplier ranking: (metric, impact, weight).
SUPPLIER_CRITERIA = [
    Criterion("farmer_service_period_in_months", "+", 3),
    Criterion("avg_time_to_grn", "-", 1),
    Criterion("total_actual_quantity", "+", 3),
    Criterion("avg_quantity_variance", "-", 1),
    Criterion("abs_avg_count_variance_indent_grn", "-", 3),
    Criterion("avg_count_variance_grn_grading", "-", 3),
    Criterion("indent_count", "+", 2),
    Criterion("avg_grading_yield", "+", 3),
]

# All-time procurement ranking, equal weights.
PROCUREMENT_CRITERIA = [
    Criterion("total_expected_qty", "+"), Criterion("total_actual_quantity", "+"),
    Criterion("avg_received_boxes", "+"), Criterion("indent_count", "+"),
    Criterion("grn_count", "+"), Criterion("indent_item_count", "+"),
    Criterion("grn_item_count", "+"),
    Criterion("avg_time_to_grn", "-"), Criterion("avg_expected_price", "-"),
    Criterion("avg_quantity_variance", "-"), Criterion("avg_expected_count_variance", "-"),
]

# Last month's ranking, equal weights.
LAST_MONTH_CRITERIA = [
    Criterion("total_actual_quantity", "+"), Criterion("lots_supplied", "+"),
    Criterion("avg_grading_yield", "+"), Criterion("indent_count", "+"),
    Criterion("avg_time_to_grn", "-"), Criterion("avg_quantity_variance", "-"),
]

METRIC_COLUMNS = [
    "farmer", "first_grn_date", "farmer_service_period_in_months", "avg_time_to_grn",
    "total_actual_quantity", "avg_quantity_variance", "abs_avg_count_variance_indent_grn",
    "avg_shrimp_count_at_grading", "avg_count_variance_grn_grading", "indent_count",
    "avg_grading_yield",
]


def by_rank(ranking: DataFrame) -> DataFrame:
    """Best rank first, missing ranks last, farmer breaking ties."""
    return ranking.orderBy(F.col("rank").asc_nulls_last(), F.col("farmer").asc())


def supplier_tenure(t: Tables, as_of: str | _dt.datetime) -> DataFrame:
    """Each farmer's first goods receipt (all history) and whole months of
    service up to ``as_of``."""
    first_by_indent = t["grn"].groupBy("indent_no").agg(F.min("created_at").alias("first"))
    items = t["indent_items"].where(F.col("farmer").isNotNull()).select("farmer", "indent_id")
    joined = items.join(first_by_indent, items["indent_id"] == first_by_indent["indent_no"])
    per = joined.groupBy("farmer").agg(F.min("first").alias("first_grn_date"))
    per = per.where(F.col("first_grn_date").isNotNull())
    return per.select("farmer", "first_grn_date",
                      whole_months(F.col("first_grn_date"), ts_literal(as_of))
                      .alias("farmer_service_period_in_months"))


def _grading_count(per: DataFrame) -> DataFrame:
    contrib = per.where(F.col("net").isNotNull() & F.col("count").isNotNull())
    agg = contrib.groupBy("lot_name").agg(
        F.sum(F.col("net") * F.col("count") * F.lit(KG_TO_LB)).alias("num"),
        F.sum("net").alias("den"))
    all_lots = per.select("lot_name").distinct()
    return (all_lots.join(agg, "lot_name", "left")
            .select("lot_name", ratio(F.col("num"), F.col("den")).alias("grading_count_per_kg")))


def lot_grading_count(t: Tables) -> DataFrame:
    """Weight-averaged count per kg of each graded lot, one count per session
    (the count of its first reading by sequence number, ties by lowest count)."""
    r = t["pp_grading_readings"]
    per_session = r.groupBy("session_id").agg(
        F.sum("weight").alias("w"), F.sum("crates").alias("c"),
        F.min_by("count", F.struct("sequence_number", F.col("count").isNull(), "count"))
        .alias("count"))
    g = t["pp_grading"].select("session_id", "lot_name", "crate_weight")
    per = g.join(per_session, "session_id", "left").select(
        "lot_name", (F.col("w") - F.col("crate_weight") * F.col("c")).alias("net"), "count")
    return _grading_count(per)


def lot_grading_count_by_size(t: Tables) -> DataFrame:
    """Weight-averaged count per kg of each graded lot, every size grade
    weighted by its own net weight."""
    r = t["pp_grading_readings"].where(F.col("count").isNotNull())
    per_size = r.groupBy("session_id", "count").agg(F.sum("weight").alias("w"),
                                                    F.sum("crates").alias("c"))
    g = t["pp_grading"].select("session_id", "lot_name", "crate_weight")
    per = g.join(per_size, "session_id", "left").select(
        "lot_name", (F.col("w") - F.col("crate_weight") * F.col("c")).alias("net"), "count")
    return _grading_count(per)


def supplier_metrics(t: Tables, as_of: str | _dt.datetime, months: int = 24,
                     since: str | _dt.datetime | None = None) -> DataFrame:
    """Per farmer, over receipts dated from ``since`` (default: ``months``
    before ``as_of``): tenure, lead time, quantities, count variances, yield.

    Rows are indent lines with their receipt lines, indents, receipts, the
    grading sessions of each line's lot and the lot's grading count; a line
    repeats once per grading session and every repeat counts.
    """
    start = ts_literal(since if since is not None else months_before(as_of, months))
    ii = t["indent_items"].select("indent_item_id", F.col("indent_id").alias("ii_indent"), "farmer",
                                  "expected_qty", "expected_count")
    gi = t["grn_items"].select("grn_item_id", F.col("indent_item_id").alias("gi_item"),
                               F.col("grn_id").alias("gi_grn"), "plant_lot_number", "quantity", "count")
    i = t["indent"].select("indent_id", "indent_date")
    g = t["grn"].select("grn_id", "grn_date")
    hl = receipt_grading(t).select(F.col("grn_item_id").alias("hl_item"), "grading_yield")
    gc = lot_grading_count(t)
    rows = (ii.join(gi, ii["indent_item_id"] == gi["gi_item"], "left")
            .join(i, ii["ii_indent"] == i["indent_id"], "left")
            .join(g, gi["gi_grn"] == g["grn_id"], "left")
            .where(F.col("grn_date") >= start)
            .join(hl, F.col("grn_item_id") == F.col("hl_item"), "left")
            .join(gc, F.col("plant_lot_number") == gc["lot_name"], "left")
            .where(F.col("farmer").isNotNull()))
    per = rows.groupBy("farmer").agg(
        F.avg(whole_hours("indent_date", "grn_date")).alias("avg_time_to_grn"),
        F.sum("quantity").alias("total_actual_quantity"),
        F.avg(F.abs(F.col("quantity") - F.col("expected_qty"))).alias("avg_quantity_variance"),
        F.avg(F.abs(F.col("count") - F.col("expected_count"))).alias("abs_avg_count_variance_indent_grn"),
        F.avg("grading_count_per_kg").alias("avg_shrimp_count_at_grading"),
        F.avg(F.col("grading_count_per_kg") - F.col("count")).alias("avg_count_variance_grn_grading"),
        F.count_distinct("indent_id").alias("indent_count"),
        F.avg("grading_yield").alias("avg_grading_yield"))
    tenure = supplier_tenure(t, as_of)
    return per.join(tenure, "farmer", "left").select(*METRIC_COLUMNS)


def supplier_ranking(t: Tables, as_of: str | _dt.datetime, months: int = 24,
                     since: str | _dt.datetime | None = None) -> DataFrame:
    """Supplier metrics (raw, unimputed) with TOPSIS closeness and tied rank."""
    metrics = supplier_metrics(t, as_of, months, since)
    return by_rank(rank_topsis(metrics, SUPPLIER_CRITERIA).select(
        *METRIC_COLUMNS, "relative_closeness", "rank"))


def unbeaten_suppliers(t: Tables, as_of: str | _dt.datetime) -> DataFrame:
    """Farmers whom no other farmer beats on all criteria of the supplier ranking at once."""
    criteria = {c.name: c.impact for c in SUPPLIER_CRITERIA}
    return unbeaten(supplier_metrics(t, as_of), criteria).select("farmer", *criteria)


def _ids(c: str) -> F.Column:
    values = F.array_sort(F.collect_set(F.col(c)))
    return F.when(F.size(values) > 0, F.array_join(values.cast("array<string>"), ","))


def _procurement_rows(t: Tables) -> DataFrame:
    """Indent lines with every receipt line of their indent (through the header)."""
    ii = t["indent_items"].select("indent_item_id", F.col("indent_id").alias("ii_indent"), "farmer",
                                  "expected_qty", "expected_price", "expected_count")
    i = t["indent"].select("indent_id", "indent_date")
    g = t["grn"].select("grn_id", "indent_no", "grn_date")
    gi = t["grn_items"].select("grn_item_id", F.col("grn_id").alias("gi_grn"),
                               F.col("indent_item_id").alias("gi_item"), "plant_lot_number",
                               "quantity", "price", "count", "received_boxes")
    return (ii.join(i, ii["ii_indent"] == i["indent_id"])
            .join(g, g["indent_no"] == i["indent_id"], "left")
            .join(gi, gi["gi_grn"] == g["grn_id"], "left")
            .where(F.col("farmer").isNotNull()))


def procurement_scorecard(t: Tables) -> DataFrame:
    """All-time procurement scorecard per farmer."""
    rows = _procurement_rows(t)
    return rows.groupBy("farmer").agg(
        F.avg(whole_hours("indent_date", "grn_date")).alias("avg_time_to_grn"),
        F.sum("expected_qty").alias("total_expected_qty"),
        F.avg("expected_price").alias("avg_expected_price"),
        F.sum("quantity").alias("total_actual_quantity"),
        F.avg("price").alias("avg_actual_price"),
        F.avg("received_boxes").alias("avg_received_boxes"),
        F.avg(F.abs(F.col("quantity") - F.col("expected_qty"))).alias("avg_quantity_variance"),
        F.avg(F.col("price") - F.col("expected_price")).alias("avg_price_variance"),
        F.avg(F.abs(F.col("count") - F.col("expected_count"))).alias("avg_expected_count_variance"),
        _ids("indent_id").alias("indent_ids"),
        _ids("indent_item_id").alias("indent_item_ids"),
        _ids("grn_id").alias("grn_ids"),
        _ids("grn_item_id").alias("grn_item_ids"),
        F.count_distinct("indent_id").alias("indent_count"),
        F.count_distinct("grn_id").alias("grn_count"),
        F.count_distinct("gi_item").alias("indent_item_count"),
        F.count_distinct("grn_item_id").alias("grn_item_count"),
        F.count_distinct("plant_lot_number").alias("lots_supplied"))


def procurement_ranking(t: Tables) -> DataFrame:
    """Equal-weight ranking on eleven all-time procurement criteria."""
    card = procurement_scorecard(t)
    names = [c.name for c in PROCUREMENT_CRITERIA]
    return by_rank(rank_topsis(card.select("farmer", *names), PROCUREMENT_CRITERIA).select(
        "farmer", *names, "relative_closeness", "rank"))


LAST_MONTH_COLUMNS = ["farmer", "avg_time_to_grn", "total_actual_quantity", "avg_quantity_variance",
                      "indent_ids", "indent_count", "plant_lot_numbers", "lots_supplied",
                      "avg_grading_yield"]


def last_month_scorecard(t: Tables, as_of: str | _dt.datetime, months: int = 1,
                         with_tenure: bool = False) -> DataFrame:
    """Scorecard over receipts dated in the ``months`` before ``as_of``, with the
    grading yield of every grading row of the same receipt and lots supplied."""
    start = ts_literal(months_before(as_of, months))
    hl = receipt_grading(t).select(F.col("grn_id").alias("hl_grn"), "grading_yield")
    rows = (_procurement_rows(t).where(F.col("grn_date") >= start)
            .join(hl, F.col("gi_grn") == F.col("hl_grn"), "left"))
    lots = F.array_sort(F.collect_set("plant_lot_number"))
    card = rows.groupBy("farmer").agg(
        F.avg(whole_hours("indent_date", "grn_date")).alias("avg_time_to_grn"),
        F.sum("quantity").alias("total_actual_quantity"),
        F.avg(F.abs(F.col("quantity") - F.col("expected_qty"))).alias("avg_quantity_variance"),
        _ids("indent_id").alias("indent_ids"),
        F.count_distinct("indent_id").alias("indent_count"),
        F.when(F.size(lots) > 0, F.array_join(lots, ",")).alias("plant_lot_numbers"),
        F.count_distinct("plant_lot_number").alias("lots_supplied"),
        F.avg("grading_yield").alias("avg_grading_yield"))
    if not with_tenure:
        return card.select(*LAST_MONTH_COLUMNS)
    tenure = supplier_tenure(t, as_of)
    return card.join(tenure, "farmer", "left").select(
        *LAST_MONTH_COLUMNS, "first_grn_date", "farmer_service_period_in_months")


def last_month_ranking(t: Tables, as_of: str | _dt.datetime) -> DataFrame:
    """Equal-weight ranking on six criteria of the last month's receipts."""
    card = last_month_scorecard(t, as_of)
    names = [c.name for c in LAST_MONTH_CRITERIA]
    return by_rank(rank_topsis(card.select("farmer", *names), LAST_MONTH_CRITERIA).select(
        "farmer", *names, "relative_closeness", "rank"))


def largest_receipt_lines(t: Tables) -> DataFrame:
    """Receipt lines holding the largest non-null quantity, ties and repeats kept."""
    gi = t["grn_items"].select("grn_item_id", "grn_id", "plant_lot_number", "quantity")
    top = gi.agg(F.max("quantity").alias("quantity"))
    return gi.join(F.broadcast(top), "quantity", "left_semi").select(
        "grn_item_id", "grn_id", "plant_lot_number", "quantity")


def ranking_snapshot_rows(ranking: DataFrame, created_at: _dt.datetime, metric: str = "topsis",
                          moving_average: str = "24 MONTH") -> DataFrame:
    """The ranking as history rows: fresh ids, renamed metrics, score and integer rank."""
    ts = ts_literal(created_at)

    def d(c: str) -> F.Column:
        return F.col(c).cast("double")

    return ranking.select(
        F.expr("uuid()").alias("id"),
        F.col("farmer").alias("farmer_id"),
        d("farmer_service_period_in_months").alias("service_period_in_months"),
        d("avg_time_to_grn").alias("avg_time_to_grn_in_hrs"),
        d("total_actual_quantity").alias("total_actual_quantity_in_kg"),
        d("avg_quantity_variance").alias("avg_quantity_variance_in_kg"),
        d("abs_avg_count_variance_indent_grn").alias("avg_abs_count_variance_indent_grn_per_kg"),
        d("avg_count_variance_grn_grading").alias("avg_count_variance_grn_grading_per_kg"),
        d("avg_grading_yield").alias("avg_grading_yield_percentage"),
        F.col("indent_count"),
        F.lit(metric).alias("metric"),
        F.col("rank").cast("int").alias("rank"),
        (F.col("relative_closeness") * 100).alias("score"),
        F.lit(moving_average).alias("moving_average"),
        ts.alias("created_at"), ts.alias("updated_at"))
