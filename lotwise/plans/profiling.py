"""Profiles of the plant's tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators import profile as P
from lotwise.functions.scalar import ts_literal
from lotwise.operators.bounds import now
from lotwise.operators.mahalanobis import distances
from lotwise.sources.tables import PLANT_TABLES, Tables

# Features profiled per table (the rule-set features, plus the indent lines'
# expected measures).
PROFILE_FEATURES = {
    "grn_items": ["quantity", "count", "received_boxes", "soft_percentage", "boxes",
                  "antibiotic_test", "fungus_percentage"],
    "indent_items": ["expected_count", "expected_qty", "expected_price"],
    "pp_grading": ["crate_weight"],
    "pp_grading_readings": ["count", "weight", "crates"],
    "pp_soaking_lot": ["count"],
    "pp_soaking": ["soak_time", "crate_weight", "soakin_count"],
    "pp_soaking_readings": ["weight", "crates"],
    "pp_packing": ["net_weight", "min_weight", "no_of_pouches", "pouch_weight", "min_glaze",
                   "max_glaze"],
    "pp_packing_master_readings": ["weight", "weight_limit"],
}

# Measures that are looked at together, per table.
JOINT_FEATURES = {name: PROFILE_FEATURES[name] for name in (
    "grn_items", "indent_items", "pp_grading_readings", "pp_soaking", "pp_soaking_readings", "pp_packing",
    "pp_packing_master_readings")} | {
    "pp_grading_grades": ["count", "uniformity_ratio"],
    "pp_cooking": ["cooking_temp", "chilling_temp"],
    "pp_cooking_readings": ["temperature", "temperature_type", "temperature_fault"],
}

CORRELATION_TABLES = ("grn_items", "pp_grading_readings", "pp_soaking", "pp_soaking_readings",
                      "pp_packing", "pp_packing_master_readings")

# Categorical columns whose frequency tables are reported.
FREQUENCY_COLUMNS = [
    ("pp_grading", "status"), ("pp_grading", "tenant_id"), ("pp_soaking", "unit_id"),
    ("pp_soaking", "process_type"), ("pp_soaking", "brand"), ("pp_soaking", "status"),
    ("pp_packing", "packing_style"), ("pp_packing_reading", "unit_id"), ("indent_items", "farmer"),
]


def _frames(t: Tables, names) -> dict[str, DataFrame]:
    """The tables that are present; absent ones are skipped."""
    return {n: t[n] for n in names if n in t}


def table_profiles(t: Tables) -> DataFrame:
    """Profile of each table's features, whole tables, no date filter."""
    frames = _frames(t, PROFILE_FEATURES)
    return P.feature_profiles(frames, PROFILE_FEATURES)


def profile_with_metadata(profile: DataFrame, generated_at: _dt.datetime | None = None) -> DataFrame:
    """The profile with its generation time and the numbers of tables and features."""
    agg = profile.agg(F.count_distinct("table_name").alias("tables"),
                      F.count(F.lit(1)).alias("features")).first()
    return profile.select("*", ts_literal(generated_at or now()).alias("generated_at"),
                          F.lit(agg["tables"]).cast("bigint").alias("total_tables"),
                          F.lit(agg["features"]).cast("bigint").alias("total_features"))


def column_summaries(t: Tables, approximate: bool = False) -> DataFrame:
    """Summary of every numeric column of every plant table."""
    return P.column_summaries(_frames(t, PLANT_TABLES), approximate=approximate)


def feature_correlations(t: Tables) -> DataFrame:
    """Pearson correlation matrix of each table's features."""
    frames = _frames(t, CORRELATION_TABLES)
    return P.correlations(frames, {k: PROFILE_FEATURES[k] for k in CORRELATION_TABLES})


def multivariate_outliers(t: Tables) -> DataFrame:
    """Rows whose measures are unusual in combination, by Mahalanobis distance within each table."""
    return distances(_frames(t, JOINT_FEATURES), JOINT_FEATURES)


def distinct_value_counts(t: Tables) -> DataFrame:
    """Distinct non-NULL values per column of every plant table."""
    return P.distinct_counts(_frames(t, PLANT_TABLES))


def value_frequencies(t: Tables) -> DataFrame:
    """Frequency tables of the chosen categorical columns."""
    frames = _frames(t, {tb for tb, _ in FREQUENCY_COLUMNS})
    return P.value_frequencies(frames, FREQUENCY_COLUMNS)
