"""Loads the plant's weight readings into one clean table and sets unusable ones aside."""

from __future__ import annotations

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.sources.sinks import write_version
from lotwise.sources.tables import Tables

# Stage, its readings and the table of its sessions.
READINGS = (
    ("grading", "pp_grading_readings", "pp_grading"),
    ("soaking", "pp_soaking_readings", "pp_soaking"),
    ("packing", "pp_packing_master_readings", "pp_packing"),
)
COLUMNS = ["stage", "session_id", "sequence_number", "weight", "created_at", "copies"]


def weight_readings(t: Tables) -> DataFrame:
    """Every reading once, with its ``stage``, all its columns, the number of its
    ``copies`` and why it is rejected, if it is.

    Rows of a table that agree in every column are one reading. It needs a session
    that exists and a weight of 0 or more.
    """
    parts = []
    for stage, readings, sessions in READINGS:
        rows = t[readings]
        known = t[sessions].select("session_id", F.lit(True).alias("known")).distinct()
        reason = (F.when(F.col("known").isNull(), "no session")
                  .when(F.col("weight").isNull() | F.isnan("weight"), "no weight")
                  .when(F.col("weight") < 0, "negative weight"))
        parts.append(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).join(known, "session_id", "left")
                     .select(F.lit(stage).alias("stage"), *rows.columns, "copies", reason.alias("reject_reason")))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def load_weight_readings(t: Tables, store: str) -> DataFrame:
    """Make the accepted readings the current version of the table ``{store}/clean`` and
    the rejected ones, with all their columns, that of ``{store}/quarantine``.

    A rerun replaces both, so neither holds a reading twice. Returns all readings.
    """
    found = weight_readings(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = write_version(found.where("reject_reason is null").select(*COLUMNS), f"{store}/clean")
        rejected = write_version(found.where("reject_reason is not null"), f"{store}/quarantine")
    finally:
        found.unpersist()
    return clean.withColumn("reject_reason", F.lit(None).cast("string")).union(rejected.select(*COLUMNS, "reject_reason"))
