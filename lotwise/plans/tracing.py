"""Follows weight through the plant: from packing sessions back to their cooking and their lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.scalar import exact, micros_between, percent
from lotwise.operators.asof import with_latest_before
from lotwise.operators.fifo import allocated
from lotwise.plans.lots import grading_session_net_weight
from lotwise.plans.safety import DAYS_TO_PACKING, cooking_control_record
from lotwise.plans.yields import packing_sessions
from lotwise.sources.tables import Tables

# Smaller amounts come from rounding alone.
LEAST_KG = 0.000001


def _lot_name(name: str):
    """Lot names match in any case and without outer spaces; a blank one is none."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def packing_cooking_record(t: Tables, days: int = DAYS_TO_PACKING) -> DataFrame:
    """The cooking session that last supplied each packing session's unit and SKU, and
    whether it kept its temperatures; nulls where none did within ``days`` days."""
    cooking = t["pp_cooking"].select("unit_id", "sku", F.col("created_at").alias("at"), F.col("session_id").alias("id"),
                                     "cooking_temp", "chilling_temp")
    packing = t["pp_packing"].select("session_id", "unit_id", F.col("product_sku").alias("sku"), F.col("created_at").alias("at"))
    found = with_latest_before(packing, cooking, ["unit_id", "sku"], days)
    control = cooking_control_record(t).select(F.col("session_id").alias("cooked"), "cooking_breaks", "chilling_breaks",
                                               "longest_break_seconds")
    return found.join(control, F.col("event.id") == F.col("cooked"), "left").select(
        "session_id", "unit_id", F.col("sku").alias("product_sku"), F.col("at").alias("packed_at"),
        F.col("event.id").alias("cooking_session_id"), F.col("event.at").alias("cooked_at"),
        (micros_between(F.col("event.at"), F.col("at")) / 3_600_000_000).alias("hours_since_cooking"),
        "event.cooking_temp", "event.chilling_temp", "cooking_breaks", "chilling_breaks", "longest_break_seconds")


def soaked_weight(t: Tables) -> DataFrame:
    """Net weight and distinct lots of every soaking session that weighed something."""
    per = (t["pp_soaking_readings"].where("weight is not null and crates is not null").groupBy("session_id")
           .agg(F.sum(exact("weight")).alias("w"), F.sum("crates").alias("c")))
    lots = (t["pp_soaking_lot"].select("session_id", _lot_name("lot_number").alias("lot")).where("lot is not null")
            .groupBy("session_id").agg(F.array_sort(F.collect_set("lot")).alias("lots")))
    net = F.col("w") - exact("crate_weight") * F.col("c")
    return (t["pp_soaking"].join(per, "session_id").withColumn("kg", net).where("kg > 0").join(lots, "session_id", "left")
            .select("session_id", "unit_id", "sku", "created_at", "kg", "lots"))


def packed_weight_by_lot(t: Tables, days: int = DAYS_TO_PACKING) -> DataFrame:
    """The weight of every packing session by the lots it came from, first in, first out.

    A session takes soaked weight of its unit and SKU that is at most ``days`` days old,
    oldest first; a soak's lots share it equally. Weight that no soak covers, or from
    soaks without lots, has no lot.
    """
    soaks = soaked_weight(t)
    stock = soaks.select("unit_id", "sku", F.col("session_id").alias("id"), F.col("created_at").alias("at"), F.col("kg").alias("amount"))
    demand = packing_sessions(t).where("packed_kg > 0").select(
        "unit_id", F.col("product_sku").alias("sku"), F.col("session_id").alias("id"), F.col("created_at").alias("at"),
        exact("packed_kg").alias("amount"))
    lots = soaks.select(F.col("session_id").alias("stock_id"), "lots")
    shared = (allocated(stock, demand, ["unit_id", "sku"], days).join(lots, "stock_id", "left")
              .select(F.col("id").alias("session_id"), F.explode_outer("lots").alias("lot_number"),
                      (F.col("amount") / F.greatest(F.size(F.coalesce("lots", F.array())), F.lit(1))).alias("kg")))
    return shared.groupBy("session_id", "lot_number").agg(F.sum("kg").alias("kg")).where(F.col("kg") >= LEAST_KG)


def lot_ledger(t: Tables) -> DataFrame:
    """Each lot's weight at receipt, grading, soaking and packing; null for a stage without a value."""
    receipts = t["grn_items"].select(_lot_name("plant_lot_number").alias("lot_number"), exact("quantity").alias("received"),
                                     F.col("created_at").alias("received_at"))
    graded = grading_session_net_weight(t).select(_lot_name("lot_name").alias("lot_number"), exact("net_weight").alias("graded"))
    soaks = soaked_weight(t).select(F.explode("lots").alias("lot_number"), (F.col("kg").cast("double") / F.size("lots")).alias("soaked_kg"))
    packed = packed_weight_by_lot(t).join(t["pp_packing"].select("session_id", "created_at"), "session_id").select(
        "lot_number", F.col("kg").alias("packed_kg"), F.col("created_at").alias("last_packed_at"))
    named = t["pp_soaking_lot"].select(_lot_name("lot_number").alias("lot_number"))
    rows = receipts
    for stage in (graded, soaks, packed, named):
        rows = rows.unionByName(stage, allowMissingColumns=True)
    rows = rows.where("lot_number is not null").groupBy("lot_number").agg(
        F.min("received_at").alias("received_at"), F.sum("received").cast("double").alias("received_kg"),
        F.sum("graded").cast("double").alias("graded_kg"), F.sum("soaked_kg").alias("soaked_kg"),
        F.sum("packed_kg").alias("packed_kg"), F.max("last_packed_at").alias("last_packed_at"))
    return rows.withColumn("packed_percent", percent("packed_kg", "received_kg"))
