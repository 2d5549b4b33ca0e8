"""Stage tables: scans with a creation cut-off, engineered features, combined tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.scalar import minutes_between, ratio, ts_literal
from lotwise.sources.tables import SCHEMAS, Tables

# Session ids at or below this belong to the plant's trial period.
TRIAL_SESSION_ID = 4144


def stage_scan(df: DataFrame, since: str | _dt.datetime | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Rows created strictly after ``since`` (all rows when None), optionally
    only some columns. The filter reaches the Parquet scan."""
    if since is not None:
        df = df.where(F.col("created_at") > ts_literal(since))
    if columns is not None:
        df = df.select(*columns)
    return df


def soaking_session_features(soaking: DataFrame) -> DataFrame:
    """Adds ``actual_soaking_time_in_minutes``: closing minus start, in fractional
    minutes (negative when closing precedes the start, NULL if either is missing)."""
    return soaking.withColumn(
        "actual_soaking_time_in_minutes", minutes_between("soak_started_at", "closed_at"))


def soaking_reading_features(readings: DataFrame) -> DataFrame:
    """Adds ``average_weight_per_crate_in_kg`` = weight / crates (NULL for 0 crates)."""
    return readings.withColumn(
        "average_weight_per_crate_in_kg", ratio(F.col("weight"), F.col("crates").cast("double")))


def cooking_lots(t: Tables, *more: str) -> DataFrame:
    """The lots of each cooking session, from their own table or the sessions' lists.
    A plant that records no cooking has none."""
    own = t.optional("pp_cooking_lot")
    if own is None:
        sessions = t.optional("pp_cooking")
        own = (t.spark.createDataFrame([], SCHEMAS["pp_cooking_lot"]) if sessions is None
               else sessions.select("session_id", F.inline("lots")))
    return own.select("session_id", "lot_number", "count", *more)


def with_features(name: str, df: DataFrame) -> DataFrame:
    """The table with the engineered features its rule set uses."""
    if name == "pp_soaking":
        return soaking_session_features(df)
    if name == "pp_soaking_readings":
        return soaking_reading_features(df)
    return df


def grading_combined(t: Tables, min_session_id: int = TRIAL_SESSION_ID,
                     grades: DataFrame | None = None) -> DataFrame:
    """Grading sessions with their grade bins and the readings of each bin.

    With a grades table (``session_id, bin_number, count, uniformity_ratio,
    created_at``) the sessions join their grades, which left-join the readings
    on (session, bin). Without one, each reading's own bin and size grade stand
    for the grade, and ``uniformity_ratio`` is NULL. Bins that are NULL or 0
    and sessions up to ``min_session_id`` are left out.
    """
    g = t["pp_grading"].where(F.col("session_id") > min_session_id)
    r = t["pp_grading_readings"]
    reading_cols = [
        F.col("r.sequence_number").alias("grading_reading_sequence_number"),
        F.col("r.sale_order"), F.col("r.product_sku"),
        F.col("r.weight").alias("weight_in_kg"), F.col("r.crates").alias("crate_count"),
        F.col("r.location_id").alias("grading_reading_location_id"),
        F.col("r.location_name").alias("grading_reading_location_name"),
        F.col("r.created_at").alias("grading_reading_created_date"),
        F.col("r.epoch").alias("grading_reading_epoch"),
        F.col("r.epoch_date").alias("grading_reading_epoch_date"),
    ]
    session_cols = [
        F.col("g.session_id"), F.col("g.lot_id"), F.col("g.lot_name"), F.col("g.crate_weight"),
        F.col("g.status"), F.col("g.tenant_id"), F.col("g.location_id").alias("grading_location_id"),
        F.col("g.created_at").alias("grading_created_date"),
        F.col("g.closed_at").alias("grading_closed_date"),
    ]
    if grades is not None:
        gr = grades.where(F.col("bin_number").isNotNull() & (F.col("bin_number") != 0))
        joined = (g.alias("g").join(gr.alias("p"), F.col("p.session_id") == F.col("g.session_id"))
                  .join(r.alias("r"), (F.col("r.session_id") == F.col("p.session_id"))
                        & (F.col("r.bin_number") == F.col("p.bin_number")), "left"))
        grade_cols = [F.col("p.count").alias("shrimp_count_per_pound"),
                      F.col("p.uniformity_ratio"), F.col("p.bin_number"),
                      F.col("p.created_at").alias("grading_grade_created_date")]
    else:
        rr = r.where(F.col("bin_number").isNotNull() & (F.col("bin_number") != 0))
        joined = g.alias("g").join(rr.alias("r"), F.col("r.session_id") == F.col("g.session_id"))
        grade_cols = [F.col("r.count").alias("shrimp_count_per_pound"),
                      F.lit(None).cast("double").alias("uniformity_ratio"), F.col("r.bin_number"),
                      F.col("r.created_at").alias("grading_grade_created_date")]
    return joined.select(*session_cols, *grade_cols, *reading_cols)


def soaking_combined(t: Tables, min_grading_session_id: int = TRIAL_SESSION_ID,
                     with_temperature: bool = False) -> DataFrame:
    """Each lot of a soaking session with the session header and its tub's readings.

    ``pp_soaking_lot`` joins ``pp_soaking`` on the session, then the readings on
    (session, tub); only lots whose grading session id exceeds
    ``min_grading_session_id`` and readings with a non-zero tub are kept. A
    session's readings repeat for each of its lots. With ``with_temperature``
    and a ``pp_soaking_temperature`` table, the tub's temperature readings are
    joined as well.
    """
    lots = t["pp_soaking_lot"].where(F.col("grading_lot_id") > min_grading_session_id)
    s = t["pp_soaking"]
    r = t["pp_soaking_readings"].where(F.col("tub_number").isNotNull() & (F.col("tub_number") != 0))
    joined = (lots.alias("l")
              .join(s.alias("s"), F.col("s.session_id") == F.col("l.session_id"))
              .join(r.alias("r"), (F.col("r.session_id") == F.col("s.session_id"))
                    & (F.col("r.tub_number") == F.col("s.tub_number"))))
    temperature_cols = []
    if with_temperature and "pp_soaking_temperature" in t:
        # Each reading pairs with every temperature of its session and tub.
        tt = t["pp_soaking_temperature"]
        joined = joined.join(tt.alias("tt"), (F.col("tt.session_id") == F.col("r.session_id"))
                             & (F.col("tt.tub_number") == F.col("r.tub_number")), "left")
        temperature_cols = [F.col("tt.temperature").alias("soaking_temperature"),
                            F.col("tt.temperature_fault").alias("soaking_temperature_fault"),
                            F.col("tt.epoch_date").alias("soaking_temperature_epoch_date")]
    return joined.select(
        F.col("l.session_id"), F.col("l.lot_number"),
        F.col("l.grading_lot_id").alias("session_id_at_grading_stage"),
        F.col("l.count").alias("shrimp_count_per_pound_during_grading_stage"),
        F.col("s.tenant_id"), F.col("s.tub_number"), F.col("s.sale_order"), F.col("s.sku"),
        F.col("s.additives"), F.col("s.soak_started_at"),
        F.col("s.closed_at").alias("soaking_closed_at"),
        F.col("s.soak_time").alias("desired_soaking_time_in_minutes"),
        F.col("s.status").alias("soaking_status"), F.col("s.crate_weight"), F.col("s.brand"),
        F.col("s.process_type"), F.col("s.soakin_count"),
        F.col("r.sequence_number").alias("soaking_reading_sequence_number"),
        F.col("r.weight").alias("weight_in_kg"), F.col("r.crates").alias("crate_count"),
        F.col("r.location_id").alias("soaking_reading_location_id"),
        F.col("r.location_name").alias("soaking_reading_location_name"),
        F.col("r.created_at").alias("soaking_reading_created_date"),
        F.col("r.epoch").alias("soaking_reading_epoch"),
        F.col("r.epoch_date").alias("soaking_reading_epoch_date"),
        *temperature_cols,
    )
