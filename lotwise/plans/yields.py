"""Stage yields: weight out over weight in, from receipt to grading, soaking and packing.

Readings are the large tables, so every query first reduces them to one row per
session (or per session and size) with a partial, map-side aggregation, and
only then joins them to the much smaller headers, receipt lines and lots, which
still grow with the data and so are joined by shuffle. The
join multiplicities of the plain SQL formulation are kept: a session's totals
count once for every receipt line or lot row it pairs with.

Weights are summed as decimals so that ``floor``, ``ceil`` and ``round`` do
not depend on the order in which partitions are added up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.scalar import (clean_po, date_operator, exact, months_before,
                                      percent, pouches_per_carton, ratio, round_half_up,
                                      sorted_distinct_join, ts_literal, DATE_OPERATORS)
from lotwise.plans.stages import cooking_lots
from lotwise.session import by_shuffle
from lotwise.sources.tables import Tables


def _d(c: Column) -> Column:
    return c.cast("double")


# --------------------------------------------------------------------------- #
# Grading
# --------------------------------------------------------------------------- #

def grading_session_totals(readings: DataFrame) -> DataFrame:
    """Per grading session: summed weight (decimal), readings with crates,
    summed crates, distinct sale orders (sorted, ``', '``) and reading rows."""
    return readings.groupBy("session_id").agg(
        F.sum(exact("weight")).alias("sum_weight"),
        F.count("crates").alias("crate_readings"),
        F.sum("crates").alias("sum_crates"),
        sorted_distinct_join("sale_order", ", ").alias("sale_orders"),
        F.count(F.lit(1)).alias("readings"),
    )


def receipt_grading(t: Tables, tare: str = "readings") -> DataFrame:
    """One row per receipt line and grading session of the line's lot (hl).

    ``net = sum(weight) - crate_weight * n`` where ``n`` is the number of
    readings with crates (``tare="readings"``) or the number of crates
    (``tare="crates"``). Columns: ``grn_item_id, grn_id, lot_name, session_id,
    hon_count, hon_weight, grading_created_at, net, hl_weight, grading_yield,
    grading_sale_orders``.
    """
    if tare not in ("readings", "crates"):
        raise ValueError("tare must be 'readings' or 'crates'")
    lines = t["grn_items"].select("grn_item_id", "grn_id", "plant_lot_number", "count", "quantity")
    sessions = t["pp_grading"].select(
        "session_id", "lot_name", "crate_weight", F.col("created_at").alias("grading_created_at"))
    totals = grading_session_totals(t["pp_grading_readings"])
    pairs = (lines.join(by_shuffle(sessions), lines["plant_lot_number"] == sessions["lot_name"])
             .join(by_shuffle(totals), "session_id", "left"))
    n = F.col("crate_readings") if tare == "readings" else F.coalesce(F.col("sum_crates"), F.lit(0))
    net = F.col("sum_weight") - exact("crate_weight") * n
    return pairs.select(
        "grn_item_id", "grn_id", "lot_name", "session_id",
        F.col("count").alias("hon_count"), F.col("quantity").alias("hon_weight"),
        "grading_created_at",
        _d(net).alias("net"),
        F.floor(net).cast("bigint").alias("hl_weight"),
        percent(_d(net), F.col("quantity")).alias("grading_yield"),
        F.col("sale_orders").alias("grading_sale_orders"),
    )


GRN_GRADING_COLUMNS = [
    "plant_lot_number", "indent_count", "indent_quantity", "indent_yield", "grn_quantity",
    "grn_count", "grading_yield", "grading_sale_orders", "hl_weight", "hon_count", "hon_weight",
    "indent_id", "grn_id", "indent_created_at",
]


def grn_grading_frame(t: Tables, tare: str = "readings") -> DataFrame:
    """Receipt-to-grading yield rows, plus ``grading_created_at`` of the session.

    ``indent ⟕ indent_items ⟕ grn_items ⟕ grn ⟕ hl``; the last join is on the
    receipt and the lot name, so a receipt with two lines of one lot pairs each
    line with both lines' grading rows.
    """
    i = t["indent"].select(F.col("indent_id"), F.col("created_at").alias("indent_created_at"))
    ii = t["indent_items"].select(
        F.col("indent_item_id").alias("ii_item"), F.col("indent_id").alias("ii_indent"),
        F.col("expected_count").alias("indent_count"), F.col("expected_qty").alias("indent_quantity"))
    gi = t["grn_items"].select(
        F.col("indent_item_id").alias("gi_item"), F.col("indent_id").alias("gi_indent"),
        F.col("grn_id").alias("gi_grn"), "plant_lot_number",
        F.col("quantity").alias("grn_quantity"), F.col("count").alias("grn_count"))
    g = t["grn"].select(F.col("grn_id"))
    hl = receipt_grading(t, tare).select(
        F.col("grn_id").alias("hl_grn"), F.col("lot_name").alias("hl_lot"), "grading_yield",
        "grading_sale_orders", "hl_weight", "hon_count", "hon_weight", "grading_created_at")
    rows = (i.join(by_shuffle(ii), i["indent_id"] == ii["ii_indent"], "left")
            .join(by_shuffle(gi), (F.col("ii_item") == F.col("gi_item")) & (F.col("indent_id") == F.col("gi_indent")),
                  "left")
            .join(by_shuffle(g), F.col("gi_grn") == g["grn_id"], "left")
            .join(by_shuffle(hl), (F.col("gi_grn") == F.col("hl_grn")) & (F.col("plant_lot_number") == F.col("hl_lot")),
                  "left"))
    return rows.select(
        "plant_lot_number", "indent_count", "indent_quantity",
        F.lit(0).alias("indent_yield"), "grn_quantity", "grn_count", "grading_yield",
        "grading_sale_orders", "hl_weight", "hon_count", "hon_weight", "indent_id", "grn_id",
        "indent_created_at", "grading_created_at")


def grn_grading_yield(t: Tables, tare: str = "readings") -> DataFrame:
    """Receipt-to-grading yield per indent line, receipt line and grading session."""
    return grn_grading_frame(t, tare).select(*GRN_GRADING_COLUMNS)


def rows_by_date_operator(frame: DataFrame, date_col: str, t1: str, t2: str,
                          columns: list[str], operators=DATE_OPERATORS) -> DataFrame:
    """One row per (operator, row it selects), for every calendar-date operator.

    A single pass: each row carries the list of operators it satisfies, which is
    then exploded.
    """
    d = F.to_date(F.col(date_col))
    matches = F.array_compact(F.array(*[
        F.when(date_operator(d, op, t1, t2), F.lit(op)) for op in operators]))
    return (frame.withColumn("grading_date", d)
            .where(F.col("grading_date").isNotNull())
            .select(F.explode(matches).alias("operator"), *columns, "grading_date"))


def filter_dates(frame: DataFrame, date_col: str, t1: str | None = None, t2: str | None = None,
                 operator: str | None = None, after: str | None = None,
                 before: str | None = None) -> DataFrame:
    """Keep rows by a calendar-date operator on ``date_col`` and/or open time
    bounds ``after < ts < before``. Each part is optional and independent."""
    ts = F.col(date_col)
    if operator is not None:
        frame = frame.where(date_operator(F.to_date(ts), operator, t1, t2))
    if after is not None:
        frame = frame.where(ts > ts_literal(after))
    if before is not None:
        frame = frame.where(ts < ts_literal(before))
    return frame


# --------------------------------------------------------------------------- #
# Soaking
# --------------------------------------------------------------------------- #

SOAKING_YIELD_COLUMNS = [
    "lot_name", "grading_sale_order", "soaking_sale_orders", "grading_yield",
    "grading_net_weight", "grn_quantity", "grading_count", "grading_weight", "soaking_cnt",
    "soaking_weight", "soaking_yield",
]


def grading_by_order_and_size(t: Tables, since: _dt.datetime | None) -> DataFrame:
    """gd: per (lot, session, sale order, size) of sessions created from ``since``:
    ``grading_weight = ceil(sum weight) - crate_weight * sum crates``."""
    r = t["pp_grading_readings"].where(F.col("sale_order").isNotNull())
    per = r.groupBy("session_id", "sale_order", "count").agg(
        F.sum(exact("weight")).alias("w"), F.sum("crates").alias("c"))
    g = t["pp_grading"]
    if since is not None:
        g = g.where(F.col("created_at") >= ts_literal(since))
    g = g.select("session_id", "lot_name", "crate_weight")
    joined = per.join(by_shuffle(g), "session_id")
    return joined.select(
        "lot_name", "session_id", "sale_order", F.col("count").alias("grading_count"),
        F.ceil(F.col("w")).cast("bigint").alias("grading_ct_wt"),
        (_d(F.ceil(F.col("w"))) - F.col("crate_weight") * F.col("c")).alias("grading_weight"))


def receipt_grading_by_lot(t: Tables) -> DataFrame:
    """hl for soaking: per (receipt, lot, quantity, crate weight), all time:
    ``grading_net_weight = sum weight - crate_weight * readings with crates``."""
    lines = t["grn_items"].select("grn_id", "plant_lot_number", "quantity")
    sessions = t["pp_grading"].where(F.col("lot_name").isNotNull()).select(
        "session_id", "lot_name", "crate_weight", "created_at")
    totals = grading_session_totals(t["pp_grading_readings"])
    pairs = (lines.join(by_shuffle(sessions), lines["plant_lot_number"] == sessions["lot_name"])
             .join(by_shuffle(totals), "session_id", "left"))
    agg = pairs.groupBy("grn_id", "lot_name", "quantity", "crate_weight").agg(
        F.sum("sum_weight").alias("w"), F.sum("crate_readings").alias("n"),
        F.min("created_at").alias("grading_created_at"))
    net = _d(F.col("w") - exact("crate_weight") * F.col("n"))
    return agg.select(
        "lot_name", net.alias("grading_net_weight"),
        F.col("quantity").alias("grn_quantity"),
        percent(net, F.col("quantity")).alias("grading_yield"), "grading_created_at")


def soaking_by_size(t: Tables, since: _dt.datetime | None, by_sale_order: bool = False) -> DataFrame:
    """sd: per (lot, size) of soaking sessions created from ``since``:
    ``soaking_weight = ceil(sum weight - sum crates * crate_weight)`` over the
    readings of the lot's sessions (a reading counts once per lot row)."""
    per = t["pp_soaking_readings"].groupBy("session_id").agg(
        F.sum(exact("weight")).alias("w"), F.sum("crates").alias("c"))
    lots = t["pp_soaking_lot"].select("session_id", "lot_number", "count")
    s = t["pp_soaking"]
    if since is not None:
        s = s.where(F.col("created_at") >= ts_literal(since))
    s = s.select("session_id", "sale_order", "crate_weight")
    joined = per.join(by_shuffle(lots), "session_id").join(by_shuffle(s), "session_id")
    keys = ["lot_number", "count"] + (["sale_order"] if by_sale_order else [])
    agg = joined.groupBy(*keys).agg(
        F.sum("w").alias("w"), F.sum("c").alias("c"), F.max("crate_weight").alias("cw"),
        sorted_distinct_join("sale_order", ", ").alias("soaking_sale_orders"))
    weight = F.ceil(F.col("w") - F.col("c") * exact("cw")).cast("bigint")
    return agg.select(*keys, "soaking_sale_orders", weight.alias("soaking_weight"))


def soaking_yield(t: Tables, as_of: str | _dt.datetime, months: int = 2) -> DataFrame:
    """Grading-to-soaking yield per lot, grading session, sale order and size,
    for sessions created in the ``months`` before ``as_of``."""
    return soaking_frame(t, as_of, months).select(*SOAKING_YIELD_COLUMNS)


def cooking_set_points(t: Tables, since: _dt.datetime | None) -> DataFrame:
    """cd: distinct (lot, size, sale order, SKU, cooking and chilling set point)
    of cooking sessions created from ``since`` that have a reading."""
    s = t["pp_cooking"]
    if since is not None:
        s = s.where(F.col("created_at") >= ts_literal(since))
    with_readings = t["pp_cooking_readings"].select("session_id").distinct()
    lots = cooking_lots(t)
    return (s.join(by_shuffle(with_readings), "session_id", "left_semi").join(by_shuffle(lots), "session_id")
            .select(F.col("lot_number").alias("cd_lot"), F.col("count").alias("cd_count"),
                    "cooking_temp", "chilling_temp").distinct())


def soaking_frame(t: Tables, as_of: str | _dt.datetime | None, months: int = 2,
                  cooking: bool = False) -> DataFrame:
    """Grading-to-soaking yield rows plus hl's ``grading_created_at``; with
    ``cooking`` (and the cooking tables present) also the cooking and chilling
    set points of the lot and size, one row per set-point pair."""
    since = months_before(as_of, months) if as_of is not None else None
    gd = grading_by_order_and_size(t, since)
    hl = receipt_grading_by_lot(t).withColumnRenamed("lot_name", "hl_lot")
    sd = soaking_by_size(t, since)
    rows = (gd.join(by_shuffle(hl), gd["lot_name"] == hl["hl_lot"], "left")
            .join(by_shuffle(sd), (gd["lot_name"] == sd["lot_number"]) & (gd["grading_count"] == sd["count"]),
                  "left"))
    extra = []
    if cooking and all(n in t for n in ("pp_cooking", "pp_cooking_readings")):
        cd = cooking_set_points(t, since)
        rows = rows.join(by_shuffle(cd), (gd["lot_name"] == cd["cd_lot"]) & (gd["grading_count"] == cd["cd_count"]),
                         "left")
        extra = ["cooking_temp", "chilling_temp"]
    return rows.select(
        "lot_name", F.col("sale_order").alias("grading_sale_order"), "soaking_sale_orders",
        "grading_yield", "grading_net_weight", "grn_quantity", "grading_count", "grading_weight",
        F.col("count").alias("soaking_cnt"), "soaking_weight",
        percent(F.col("soaking_weight").cast("double"), F.col("grading_weight")).alias("soaking_yield"),
        *extra, "grading_created_at")


# --------------------------------------------------------------------------- #
# Packing
# --------------------------------------------------------------------------- #

PACKING_YIELD_COLUMNS = ["unit_id", "soak_sale_order", "pack_sale_order", "brand", "sku",
                         "soak_weight", "pak_wt", "pack_yield"]


def soaked_by_unit_sku(t: Tables) -> DataFrame:
    """soak: per (unit, SKU): ``round(sum(weight - crate_weight * crates))`` over
    the readings of every lot row's session, with distinct sale orders and brands."""
    r = t["pp_soaking_readings"]
    both = F.col("weight").isNotNull() & F.col("crates").isNotNull()
    per = r.groupBy("session_id").agg(
        F.sum(F.when(both, exact("weight"))).alias("w"),
        F.sum(F.when(both, F.col("crates"))).alias("c"))
    lots = t["pp_soaking_lot"].select("session_id")
    s = t["pp_soaking"].select("session_id", "unit_id", "sku", "sale_order", "brand", "crate_weight")
    joined = lots.join(by_shuffle(per), "session_id", "left").join(by_shuffle(s), "session_id", "left")
    net = F.col("w") - exact("crate_weight") * F.col("c")
    return joined.groupBy("unit_id", "sku").agg(
        _d(round_half_up(F.sum(net), 0)).alias("soak_weight"),
        sorted_distinct_join("sale_order", ",").alias("soak_sale_order"),
        sorted_distinct_join("brand", ",").alias("brand"))


def packing_sessions(t: Tables) -> DataFrame:
    """Packing sessions that have master-carton and pouch readings, with their
    counts and packed weight: one row per (session, unit) of ``pp_packing``."""
    mc = t["pp_packing_master_readings"].groupBy("session_id", "unit_id").agg(
        F.count("sequence_number").alias("mc_qty"))
    pc = t["pp_packing_reading"].groupBy("session_id", "unit_id").agg(
        F.count("id").alias("pouch_qty"))
    p = t["pp_packing"].select("session_id", "unit_id", "product_sku", "customer_po",
                               "packing_style", "net_weight", "created_at")
    joined = p.join(by_shuffle(mc), ["session_id", "unit_id"]).join(by_shuffle(pc), ["session_id", "unit_id"])
    ppc = pouches_per_carton("packing_style")
    packed = round_half_up(F.col("mc_qty") * ppc * exact("net_weight"), 0)
    return joined.select(
        "session_id", "unit_id", "product_sku",
        clean_po("customer_po").alias("customer_po_clean"),
        "mc_qty", "pouch_qty", ppc.alias("pouches_per_carton"),
        _d(packed).alias("packed_kg"), "created_at")


def packing_session_quantities(t: Tables) -> DataFrame:
    """Cartons, pouches and packed weight per packing session and unit."""
    return packing_sessions(t).drop("created_at")


def packed_by_unit_sku(t: Tables) -> DataFrame:
    """pack: per (unit, SKU) over counted sessions: packed weight, cleaned orders,
    carton and pouch counts, and the earliest session time."""
    return packing_sessions(t).groupBy("unit_id", "product_sku").agg(
        F.sum("packed_kg").alias("pak_wt"),
        sorted_distinct_join("customer_po_clean", ",").alias("pack_sale_order"),
        F.sum("mc_qty").alias("mc_qty"), F.sum("pouch_qty").alias("pouch_qty"),
        F.min("created_at").alias("first_packed_at"))


def packing_frame(t: Tables) -> DataFrame:
    """Soaking-to-packing yield rows plus carton counts and ``first_packed_at``."""
    soak = soaked_by_unit_sku(t)
    pack = packed_by_unit_sku(t).withColumnRenamed("unit_id", "pack_unit")
    rows = soak.join(by_shuffle(pack), (soak["unit_id"] == pack["pack_unit"]) & (soak["sku"] == pack["product_sku"]),
                     "left")
    pack_yield = round_half_up(ratio(F.lit(100.0) * F.col("pak_wt"), F.col("soak_weight")), 1)
    return rows.select(
        "unit_id", "soak_sale_order", "pack_sale_order", "brand", "sku", "soak_weight", "pak_wt",
        pack_yield.alias("pack_yield"), "mc_qty", "pouch_qty", "first_packed_at",
        F.col("pack_unit").isNotNull().alias("packed"))


def packing_yield(t: Tables) -> DataFrame:
    """Soaking-to-packing yield per production unit and SKU, all time."""
    return packing_frame(t).select(*PACKING_YIELD_COLUMNS)
