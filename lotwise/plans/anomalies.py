"""Anomaly jobs: fit rule sets, score stage tables and yield frames, report.

Fitting reads every feature of every table in one stacked frame (see
``lotwise.operators.bounds``); scoring is one projection per table with the
fitted bounds as literals.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lotwise.operators.bounds import Bound, Rule, bounds_frame, bounds_from_frame, fit
from lotwise.operators.scoring import score_columns, score_with_agreement, violated_bound
from lotwise.plans import rules as R
from lotwise.plans import yields as Y
from lotwise.plans.stages import stage_scan, with_features
from lotwise.session import work_dir
from lotwise.sources.sinks import read_latest, write_csv, write_records, write_table, write_version
from lotwise.sources.tables import Tables, table_path

# Rows created after this instant are the fitting window of the stage tables.
FIT_SINCE = "2025-06-01 00:00:00"

# Row identifiers copied into each table's scored output.
SCORED_KEYS = {
    "grn_items": ["grn_item_id"],
    "pp_grading": ["session_id"],
    "pp_grading_readings": ["session_id", "sequence_number"],
    "pp_soaking_lot": ["session_id", "lot_number"],
    "pp_soaking": ["session_id"],
    "pp_soaking_readings": ["session_id", "sequence_number"],
    "pp_packing": ["session_id", "unit_id"],
    "pp_packing_master_readings": ["session_id", "unit_id", "sequence_number"],
}
SCORED_TABLES = tuple(SCORED_KEYS)


def stage_frames(t: Tables, datasets: Sequence[str], since: str | None = FIT_SINCE) -> dict[str, DataFrame]:
    """Each present table with its engineered features, cut to rows created
    after ``since``; absent tables are skipped."""
    return {d: stage_scan(with_features(d, t[d]), since) for d in datasets if d in t}


def fit_table_bounds(t: Tables, datasets: Sequence[str] = SCORED_TABLES,
                     since: str | None = FIT_SINCE, approximate: bool = False,
                     rules: Sequence[Rule] | None = None) -> list[Bound]:
    """Fit the stage-table rule set (or ``rules``) on the given tables."""
    rules = [r for r in (rules or R.TABLE_RULES) if r.dataset in datasets]
    return fit(stage_frames(t, datasets, since), rules, approximate=approximate)


def feature_threshold_fit(t: Tables, since: str | None = FIT_SINCE, approximate: bool = False,
                          generated_at: _dt.datetime | None = None) -> DataFrame:
    """The thresholds table of the stage-table rule set."""
    bounds = fit_table_bounds(t, SCORED_TABLES, since, approximate)
    return bounds_frame(t.spark, bounds, generated_at)


def score_table(t: Tables, dataset: str, bounds: Sequence[Bound]) -> DataFrame:
    """Every row of a stage table scored on each of its features, per strategy."""
    df = with_features(dataset, t[dataset])
    mine = [b for b in bounds if b.dataset == dataset]
    return score_columns(df, mine, SCORED_KEYS[dataset], R.features_of(R.TABLE_RULES, dataset))


def grading_weight_anomalies(t: Tables, bounds: Sequence[Bound]) -> DataFrame:
    """Each grading reading's weight against its IQR and MAD bounds."""
    mine = [b for b in bounds if b.dataset == "pp_grading_readings" and b.feature == "weight"
            and b.strategy in ("iqr", "mad")]
    return score_columns(t["pp_grading_readings"], mine, ["session_id", "sequence_number"],
                         ["weight"], prefix_feature=False)


def anomaly_counts_by_feature(t: Tables, bounds: Sequence[Bound]) -> DataFrame:
    """Per (dataset, feature, strategy): rows scored, rows with a value, rows
    flagged and the flagged share. One aggregation per table, all in one job."""
    parts = []
    for dataset in SCORED_TABLES:
        mine = [b for b in bounds if b.dataset == dataset]
        if not mine:
            continue
        scored = score_table(t, dataset, mine)
        aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
        for i, b in enumerate(mine):
            aggs.append(F.count(F.nanvl(F.col(f"`{b.feature}`").cast("double"),
                                        F.lit(None).cast("double"))).alias(f"_p{i}"))
            aggs.append(F.count_if(F.col(f"`{b.feature}_{b.strategy}_anomaly`")).alias(f"_f{i}"))
            entries.append(F.struct(F.lit(b.feature).alias("feature"),
                                    F.lit(b.strategy).alias("strategy"),
                                    F.col(f"_p{i}").alias("present_rows"),
                                    F.col(f"_f{i}").alias("flagged_rows")))
        one = scored.agg(*aggs)
        parts.append(one.select(F.lit(dataset).alias("dataset"), F.col("_rows").alias("scored_rows"),
                                F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dataset", "feature", "strategy", "scored_rows", "present_rows", "flagged_rows",
        F.try_divide(F.col("flagged_rows").cast("double"),
                     F.nullif(F.col("present_rows"), F.lit(0)).cast("double")).alias("flagged_share"))


# --------------------------------------------------------------------------- #
# Stage-yield frames
# --------------------------------------------------------------------------- #

# Date column each yield frame is filtered on in a report.
YIELD_DATE_COLUMNS = {
    "grn_grading_yield_data": "grading_created_at",
    "soaking_yield_data": "grading_created_at",
    "packing_yield_data": "first_packed_at",
}
YIELD_COLUMNS = {
    "grn_grading_yield_data": Y.GRN_GRADING_COLUMNS,
    "soaking_yield_data": Y.SOAKING_YIELD_COLUMNS,
    "packing_yield_data": Y.PACKING_YIELD_COLUMNS,
}


def check_stage(stage: str) -> None:
    if stage in R.UNBUILT_STAGES:
        raise ValueError(f"stage {stage!r} has no yield frame; expected one of {R.YIELD_STAGES}")
    if stage not in R.YIELD_STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {R.YIELD_STAGES}")


def yield_frame(t: Tables, stage: str, as_of: str, with_date: bool = False) -> DataFrame:
    """The stage-yield frame of ``stage`` (with its date column if asked)."""
    check_stage(stage)
    if stage == "grn_grading_yield_data":
        df = Y.grn_grading_frame(t)
    elif stage == "soaking_yield_data":
        df = Y.soaking_frame(t, as_of)
    else:
        df = Y.packing_frame(t)
    cols = YIELD_COLUMNS[stage] + ([YIELD_DATE_COLUMNS[stage]] if with_date else [])
    return df.select(*cols)


def stored_version(t: Tables, name: str, settings: Sequence[str], inputs: Sequence[str], make) -> DataFrame:
    """A table made once and kept in the work folder.

    It is keyed by its settings and the size and modification time of every input
    file as Spark lists them, so changed data is worked on again, in any storage.
    Frames that have no folder are always made anew.
    """
    if t.root is None:
        return make()
    files = (t.spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(t.root, table) for table in inputs if table in t]))
    # Only the listing is read: the content column is not asked for.
    version = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    digest = hashlib.sha1("|".join([name, *map(str, settings), *map(str, version)]).encode()).hexdigest()[:20]
    folder = f"{work_dir(t.spark)}/{name}-{digest}"
    try:
        return read_latest(t.spark, folder)
    except (AnalysisException, FileNotFoundError):
        return write_version(make(), folder)


def stored_bounds(t: Tables, name: str, settings: Sequence[str], inputs: Sequence[str],
                  fit_fn) -> list[Bound]:
    """Bounds fitted once per version of their inputs, see :func:`stored_version`."""
    return bounds_from_frame(stored_version(t, f"thresholds/{name}", settings, inputs, lambda: bounds_frame(t.spark, fit_fn())))


def fit_yield_bounds(t: Tables, as_of: str, stages: Sequence[str] = R.YIELD_STAGES) -> list[Bound]:
    """Fit the yield rule set on the whole stage-yield frames (no date filter)."""
    frames = {s: yield_frame(t, s, as_of) for s in stages}
    return fit(frames, [r for r in R.YIELD_RULES if r.dataset in stages], persist=True)


def cross_stage_threshold_fit(t: Tables, as_of: str,
                              generated_at: _dt.datetime | None = None) -> DataFrame:
    """The thresholds table of the yield rule set."""
    return bounds_frame(t.spark, fit_yield_bounds(t, as_of), generated_at)


def yield_report(t: Tables, stage: str, bounds: Sequence[Bound], as_of: str,
                 t1: str | None = None, t2: str | None = None,
                 operator: str | None = None) -> DataFrame:
    """Scored yield frame of one stage: the frame's rows in the date filter,
    with bounds, flags, agreement, deviation and remarks for each feature."""
    frame = yield_frame(t, stage, as_of, with_date=True)
    if operator is not None:
        frame = Y.filter_dates(frame, YIELD_DATE_COLUMNS[stage], t1, t2, operator)
    frame = frame.drop(YIELD_DATE_COLUMNS[stage])
    mine = [b for b in bounds if b.dataset == stage]
    return score_with_agreement(frame, mine, R.features_of(R.YIELD_RULES, stage))


def yield_anomaly_counts(reports: dict[str, DataFrame], bounds: Sequence[Bound]) -> DataFrame:
    """Per (stage, feature): rows, rows flagged by IQR, by MAD, by both, and
    rows with a ``very ...`` remark."""
    parts = []
    for stage, df in reports.items():
        feats = [f for f in R.features_of(R.YIELD_RULES, stage) if f"{f}_final_anomaly" in df.columns]
        aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
        for i, f in enumerate(feats):
            aggs += [F.count_if(F.col(f"{f}_iqr_anomaly")).alias(f"_i{i}"),
                     F.count_if(F.col(f"{f}_mad_anomaly")).alias(f"_m{i}"),
                     F.count_if(F.col(f"{f}_final_anomaly")).alias(f"_a{i}"),
                     F.count_if(F.col(f"{f}_remarks").contains("very ")).alias(f"_v{i}")]
            entries.append(F.struct(F.lit(f).alias("feature"), F.col(f"_i{i}").alias("iqr_flagged"),
                                    F.col(f"_m{i}").alias("mad_flagged"),
                                    F.col(f"_a{i}").alias("final_flagged"),
                                    F.col(f"_v{i}").alias("very_rows")))
        one = df.agg(*aggs)
        parts.append(one.select(F.lit(stage).alias("dataset"), F.col("_rows").alias("scored_rows"),
                                F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "feature", "scored_rows", "iqr_flagged", "mad_flagged",
                      "final_flagged", "very_rows")


def anomaly_alerts(reports: dict[str, DataFrame], bounds: Sequence[Bound]) -> DataFrame:
    """One alert row per (report row, feature) whose final flag is set."""
    parts = []
    for stage, df in reports.items():
        entries = []
        for f in R.features_of(R.YIELD_RULES, stage):
            if f"{f}_final_anomaly" not in df.columns:
                continue
            fb = [b for b in bounds if b.dataset == stage and b.feature == f]
            x = F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))
            bound = violated_bound(x, fb)
            entries.append(F.when(F.col(f"{f}_final_anomaly"), F.struct(
                F.lit(f).alias("feature"), x.alias("value"), bound.alias("bound"),
                F.coalesce(*[x < b.lower for b in fb if b.lower is not None], F.lit(False)).alias("below"),
                F.col(f"{f}_deviation").alias("deviation"), F.col(f"{f}_remarks").alias("remarks"))))
        if not entries:
            continue
        parts.append(df.select(F.lit(stage).alias("stage"),
                               F.inline(F.array_compact(F.array(*entries)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Without a bound in the row, a bound of 0 was violated.
    side = F.when(F.col("value") < F.coalesce("bound", F.when(F.col("below"), F.lit(0.0))), "below").otherwise("above")
    alert = F.format_string(
        "%s: %s is %s, %s the bound %s by %s%% (%s).",
        F.col("stage"), F.col("feature"), F.col("value").cast("string"), side,
        F.coalesce(F.col("bound").cast("string"), F.lit("0")),
        F.coalesce(F.round("deviation", 2).cast("string"), F.lit("an unmeasurable share")),
        F.col("remarks"))
    return out.select("stage", "feature", "value", "bound", "deviation", "remarks",
                      alert.alias("alert"))


def clean_records(df: DataFrame) -> DataFrame:
    """NaN and infinities in floating columns become NULL, for JSON records."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("double", "float"):
            bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
            c = F.when(bad, F.lit(None).cast(field.dataType)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_reports(reports: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each stage's scored rows as a table (``{folder}/{stage}/table``), as CSV with
    a header row (``.../csv``) and as JSON records with timestamps as text and NaN or
    infinities as NULL (``.../json``). Each report is computed once; returns the tables."""
    out = {}
    for stage, df in reports.items():
        out[stage] = df.sparkSession.read.parquet(write_table(clean_records(df), f"{folder}/{stage}/table"))
        write_csv(out[stage], f"{folder}/{stage}/csv")
        write_records(out[stage], f"{folder}/{stage}/json")
    return out
