"""Food-safety records: what to hold after a positive test, and cooking temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.functions.scalar import minutes_between
from lotwise.sources.tables import Tables

# Soaked shrimp is packed within this many days.
DAYS_TO_PACKING = 7


def _lot_key(name: str):
    """Lot names match in any case and without outer spaces."""
    return F.upper(F.trim(name))


def recall_hold_list(t: Tables, days: int = DAYS_TO_PACKING) -> DataFrame:
    """Packing sessions that may contain shrimp of a lot that tested positive for
    antibiotics: same unit and SKU as one of its soaks, at most ``days`` later."""
    positive = (t["grn_items"].where("antibiotic_test = 1 and plant_lot_number is not null")
                .select(_lot_key("plant_lot_number").alias("lot")).distinct())
    soaks = (t["pp_soaking_lot"].select("session_id", _lot_key("lot_number").alias("lot")).join(positive, "lot")
             .join(t["pp_soaking"].select("session_id", "unit_id", "sku", F.col("created_at").alias("soaked_at")), "session_id")
             .select("unit_id", F.col("sku").alias("product_sku"), "soaked_at", "lot").distinct())
    # A soak meets packing sessions day by day, so a busy unit's rows are not all paired.
    day = F.to_date("soaked_at")
    soaks = soaks.withColumn("day", F.explode(F.sequence(day, F.date_add(day, days))))
    packing = t["pp_packing"].select("session_id", "unit_id", "product_sku", "customer_po", F.col("created_at").alias("packed_at"))
    held = (packing.withColumn("day", F.to_date("packed_at")).join(soaks, ["unit_id", "product_sku", "day"])
            .where((F.col("packed_at") >= F.col("soaked_at"))
                   & (F.col("packed_at") <= F.col("soaked_at") + F.expr(f"interval {days} days")))
            .groupBy(*packing.columns).agg(F.array_sort(F.collect_set("lot")).alias("positive_lots")))
    cartons = (t["pp_packing_master_readings"].where("sequence_number is not null")
               .groupBy("session_id", "unit_id").agg(F.count("*").alias("cartons")))
    order = F.coalesce(F.nullif(F.ltrim("customer_po"), F.lit("")), F.lit("DUMMY"))
    return held.join(cartons, ["session_id", "unit_id"], "left").select(
        "session_id", "unit_id", "product_sku", order.alias("customer_po"), "packed_at", "positive_lots",
        F.coalesce("cartons", F.lit(0)).cast("bigint").alias("cartons"))


def cooking_control_record(t: Tables) -> DataFrame:
    """Whether each cooking session kept its temperatures, and its longest break.

    Cooking readings (type 1) must reach the cooking set point, chilling readings
    (type 2) must not exceed the chilling one. Repeated rows count once, faulty
    readings not at all. A break lasts from the first to the last of a location's
    consecutive moments with a reading out of bounds.
    """
    sessions = t["pp_cooking"].select("session_id", "cooking_temp", "chilling_temp")
    readings = (t["pp_cooking_readings"].distinct()
                .where("temperature is not null and coalesce(temperature_fault, 0) <> 1 and temperature_type in (1, 2)")
                .join(sessions, "session_id"))
    cooking, value = F.col("temperature_type") == 1, F.col("temperature")
    out = F.when(cooking, value < F.col("cooking_temp")).otherwise(value > F.col("chilling_temp"))
    moments = (readings.withColumn("out", F.coalesce(out, F.lit(False)))
               .groupBy("session_id", "temperature_type", "location_id", "epoch_date")
               .agg(F.max("out").alias("broken"), F.count("*").alias("n"), F.count_if("out").alias("breaks"),
                    F.min("temperature").alias("low"), F.max("temperature").alias("high")))
    place = ["session_id", "temperature_type", "location_id"]
    # Moments in order since the last sound one belong to one run.
    run = F.count_if(~F.col("broken")).over(
        Window.partitionBy(*place).orderBy("epoch_date").rowsBetween(Window.unboundedPreceding, 0))
    runs = (moments.withColumn("run", run).groupBy(*place, "run")
            .agg(F.min(F.when(F.col("broken"), F.col("epoch_date"))).alias("first"),
                 F.max(F.when(F.col("broken"), F.col("epoch_date"))).alias("last"),
                 F.sum("n").alias("n"), F.sum("breaks").alias("breaks"), F.min("low").alias("low"), F.max("high").alias("high")))
    chilling = ~cooking
    per = runs.groupBy("session_id").agg(
        F.sum(F.when(cooking, F.col("n"))).alias("cooking_readings"), F.sum(F.when(cooking, F.col("breaks"))).alias("cooking_breaks"),
        F.min(F.when(cooking, F.col("low"))).alias("min_cooking_temperature"),
        F.sum(F.when(chilling, F.col("n"))).alias("chilling_readings"),
        F.sum(F.when(chilling, F.col("breaks"))).alias("chilling_breaks"),
        F.max(F.when(chilling, F.col("high"))).alias("max_chilling_temperature"),
        F.max(minutes_between("first", "last") * 60).alias("longest_break_seconds"))
    counts = ("cooking_readings", "cooking_breaks", "chilling_readings", "chilling_breaks")
    rows = sessions.select("session_id").join(per, "session_id", "left").fillna(0, counts).fillna(0.0, "longest_break_seconds")
    return rows.select("session_id", "cooking_readings", "cooking_breaks", "min_cooking_temperature", "chilling_readings",
                       "chilling_breaks", "max_chilling_temperature", "longest_break_seconds")
