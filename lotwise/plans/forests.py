"""Isolation forests of the grading stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.scalar import ts_literal
from lotwise.operators.forest import Forest, ForestParams, fit_forest, score_forest
from lotwise.plans.stages import grading_combined
from lotwise.sources.sinks import write_table
from lotwise.sources.tables import Tables

# Columns of the combined grading table the stage model is trained on.
STAGE_MODEL_FEATURES = ["crate_weight", "shrimp_count_per_pound", "bin_number", "weight_in_kg",
                        "crate_count"]
# The same measures per grading reading.
READING_FEATURES = ["crate_weight", "count", "bin_number", "weight", "crates"]


def grading_readings_with_crate_weight(t: Tables) -> DataFrame:
    """Grading readings with their session's crate weight (NULL if the session is unknown)."""
    g = t["pp_grading"].select("session_id", "crate_weight")
    return t["pp_grading_readings"].join(g, "session_id", "left")


def train_stage_model(t: Tables, params: ForestParams = ForestParams()) -> Forest:
    """Isolation forest on five columns of the combined grading table."""
    return fit_forest(grading_combined(t, grades=t.optional("pp_grading_grades")), STAGE_MODEL_FEATURES, params)


def store_stage_model(t: Tables, before: str, store: str, params: ForestParams = ForestParams()) -> None:
    """Train the stage model on the sessions created before a time and write it,
    with its label cut-off, as a node table."""
    frame = grading_combined(t, grades=t.optional("pp_grading_grades"))
    earlier = frame.where(F.col("grading_created_date") < ts_literal(before))
    write_table(fit_forest(earlier, STAGE_MODEL_FEATURES, params).as_table(), store)


def stage_model_labels(t: Tables, since: str, store: str) -> DataFrame:
    """Label the bins of sessions created since a time (-1 outlier, 1 inlier) with a
    stored stage model. Bins with a missing measure have no label."""
    frame = grading_combined(t, grades=t.optional("pp_grading_grades"))
    later = (frame.where(F.col("grading_created_date") >= ts_literal(since))
             .withColumnRenamed("grading_reading_sequence_number", "sequence_number"))
    model = Forest.from_table(t.spark.read.parquet(store))
    keep = ["session_id", "bin_number", "sequence_number", "crate_weight", "shrimp_count_per_pound", "weight_in_kg", "crate_count"]
    return score_forest(later, model, keep=keep)


def grading_reading_forest(t: Tables, store: str, params: ForestParams = ForestParams()) -> DataFrame:
    """Fit a forest on grading readings, store it as a node table in ``store``,
    reload it and label every reading (-1 outlier, 1 inlier)."""
    readings = grading_readings_with_crate_weight(t)
    forest = fit_forest(readings, READING_FEATURES, params)
    write_table(forest.as_table(), store)
    stored = Forest.from_table(readings.sparkSession.read.parquet(store))
    scored = score_forest(readings, stored, keep=["session_id", "sequence_number"])
    return scored.select("session_id", "sequence_number", "anomaly_score", F.col("label").cast("int"))
