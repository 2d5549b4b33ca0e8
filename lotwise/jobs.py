"""The plant's queries as jobs: each takes a session and a data folder and
returns a DataFrame.

The folder holds one Parquet file per table (``{name}.parquet``). Time-bound
queries take ``as_of`` and date parameters; the defaults below are the plant's
standard report settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.bounds import now, rules_to_json
from lotwise.operators.density import clustered
from lotwise.operators.envelope import with_envelope
from lotwise.operators.outlier_factor import outlier_factors
from lotwise.plans import anomalies as A
from lotwise.plans import backtest as B
from lotwise.plans import causes as CA
from lotwise.plans import cooking as C
from lotwise.plans import forests as FO
from lotwise.plans import intake as I
from lotwise.plans import lots as L
from lotwise.plans import monthly as M
from lotwise.plans import profiling as F
from lotwise.plans import safety as SA
from lotwise.plans import scales as SC
from lotwise.plans import stages as S
from lotwise.plans import suppliers as P
from lotwise.plans import tracing as TR
from lotwise.plans import yields as Y
from lotwise.session import fresh_dir, work_dir
from lotwise.sources.sinks import append_snapshot, write_version
from lotwise.sources.tables import Tables
from lotwise.streaming import grading_yield as GY
from lotwise.streaming import overdue_soaks as OS
from lotwise.streaming import packing_output as PO
from lotwise.streaming import scoring as ST

# Reports are computed as of this instant.
AS_OF = "2026-07-01 00:00:00"
# The yield anomaly reports cover grading or packing dates in this range.
REPORT_FROM, REPORT_TO = "2026-01-01", "2026-03-31"
# Dates of the date-operator sample.
OPERATOR_T1, OPERATOR_T2 = "2026-01-15", "2026-02-15"
# Start of the supplier ranking over an exact date range.
RANKING_SINCE = "2025-07-01 00:00:00"


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.at(spark, root)


# ----------------------------------------------------------------- yields --

def grn_grading_yield(spark: SparkSession, root: str) -> DataFrame:
    """Receipt-to-grading yield per indent line, receipt line and grading session."""
    return Y.grn_grading_yield(_tables(spark, root))


def grn_grading_yield_by_crates(spark: SparkSession, root: str) -> DataFrame:
    """Receipt-to-grading yield with the tare taken per crate."""
    return Y.grn_grading_yield(_tables(spark, root), tare="crates")


def soaking_yield(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Grading-to-soaking yield over the two months before ``as_of``."""
    return Y.soaking_yield(_tables(spark, root), as_of)


def packing_yield(spark: SparkSession, root: str) -> DataFrame:
    """Soaking-to-packing yield per unit and SKU, all time."""
    return Y.packing_yield(_tables(spark, root))


def packing_session_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Cartons, pouches and packed weight per packing session and unit."""
    return Y.packing_session_quantities(_tables(spark, root))


def yield_rows_by_date_operator(spark: SparkSession, root: str, t1: str = OPERATOR_T1,
                                t2: str = OPERATOR_T2) -> DataFrame:
    """Receipt-to-grading rows selected by each calendar-date operator."""
    frame = Y.grn_grading_frame(_tables(spark, root))
    return Y.rows_by_date_operator(frame, "grading_created_at", t1, t2,
                                   ["plant_lot_number", "grn_id", "grading_yield", "hl_weight"])


# ----------------------------------------------------------------- stages --

def soaking_combined(spark: SparkSession, root: str) -> DataFrame:
    """Each soaking lot with its session header and its tub's readings."""
    return S.soaking_combined(_tables(spark, root))


def grading_combined(spark: SparkSession, root: str) -> DataFrame:
    """Grading sessions with their bins and bin readings, after the trial period
    (bins from the grades table when the plant records one)."""
    t = _tables(spark, root)
    return S.grading_combined(t, grades=t.optional("pp_grading_grades"))


def soaking_session_features(spark: SparkSession, root: str) -> DataFrame:
    """Actual soak time per soaking session."""
    df = S.soaking_session_features(_tables(spark, root)["pp_soaking"])
    return df.select("session_id", "unit_id", "soak_time", "crate_weight", "soakin_count",
                     "actual_soaking_time_in_minutes")


def soaking_reading_features(spark: SparkSession, root: str) -> DataFrame:
    """Average weight per crate of each soaking reading."""
    df = S.soaking_reading_features(_tables(spark, root)["pp_soaking_readings"])
    return df.select("session_id", "tub_number", "sequence_number", "weight", "crates",
                     "average_weight_per_crate_in_kg")


def weight_reading_intake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All weight readings without repeats; unusable ones go to a quarantine table."""
    return I.load_weight_readings(_tables(spark, root), store or f"{work_dir(spark)}/weight_readings")


# -------------------------------------------------------------- anomalies --

def feature_threshold_fit(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit IQR, MAD and z-score bounds of the stage-table rule set and store
    them as the current version of the thresholds table (earlier fits are kept
    as older versions)."""
    store = store or f"{work_dir(spark)}/thresholds_feature_wise"
    return write_version(A.feature_threshold_fit(_tables(spark, root)), store)


def approx_feature_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The stage-table bounds from bounded-error quantile sketches."""
    return A.feature_threshold_fit(_tables(spark, root), approximate=True)


def threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What bounds fitted on all earlier months would have flagged in each month."""
    return B.threshold_backtest(_tables(spark, root))


def monthly_threshold_update(spark: SparkSession, root: str, store: str | None = None,
                             month: str | None = None) -> DataFrame:
    """Bounds by month from stored summaries. With the ``store`` of earlier runs and a
    ``month`` (its first day) only that month's rows are read."""
    t = _tables(spark, root)
    store = store or fresh_dir(spark, "monthly_summaries")
    M.store_summaries(t, store, month)
    return M.monthly_bounds(t, store)


def cooking_grade_anomalies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Values of the cooking and hand-grading tables outside their bounds, which are
    fitted and added to the thresholds table."""
    t = _tables(spark, root)
    return C.values_outside(t, C.fit_cooking_bounds(t, store or f"{work_dir(spark)}/thresholds_feature_wise"))


def scale_drift(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a grading scale drifted."""
    return SC.scale_drift(_tables(spark, root))


# Tables each yield frame is built from.
YIELD_INPUTS = ("indent", "indent_items", "grn", "grn_items", "pp_grading", "pp_grading_readings",
                "pp_soaking", "pp_soaking_lot", "pp_soaking_readings", "pp_packing",
                "pp_packing_master_readings", "pp_packing_reading", "pp_cooking", "pp_cooking_lot",
                "pp_cooking_readings")


def _table_bounds(t: Tables, datasets) -> list:
    """Stage-table bounds of ``datasets``. A table's bounds depend on that table
    alone, so the whole rule set is fitted once per input version (one stacked
    pass over every table) and each query takes its tables' rows."""
    every = list(A.SCORED_TABLES)
    fitted = A.stored_bounds(t, "tables", [A.FIT_SINCE, rules_to_json(A.R.TABLE_RULES), *every], every,
                             lambda: A.fit_table_bounds(t, every))
    return [b for b in fitted if b.dataset in set(datasets)]


def _yield_bounds(t: Tables, as_of: str, stages) -> list:
    """Yield-frame bounds of ``stages``, taken from one fit of all three frames
    per input version."""
    every = list(A.R.YIELD_STAGES)
    fitted = A.stored_bounds(t, "yields", [as_of, rules_to_json(A.R.YIELD_RULES), *every], YIELD_INPUTS,
                             lambda: A.fit_yield_bounds(t, as_of, every))
    return [b for b in fitted if b.dataset in set(stages)]


def _score(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    t = _tables(spark, root)
    return A.score_table(t, dataset, _table_bounds(t, [dataset]))


def grn_item_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every receipt line scored on each rule-set feature."""
    return _score(spark, root, "grn_items")


def grading_session_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every grading session scored on each rule-set feature."""
    return _score(spark, root, "pp_grading")


def grading_reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every grading reading scored on each rule-set feature."""
    return _score(spark, root, "pp_grading_readings")


def soaking_lot_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every soaking lot row scored on each rule-set feature."""
    return _score(spark, root, "pp_soaking_lot")


def soaking_session_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every soaking session scored on each rule-set feature."""
    return _score(spark, root, "pp_soaking")


def soaking_reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every soaking reading scored on each rule-set feature."""
    return _score(spark, root, "pp_soaking_readings")


def packing_session_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every packing session scored on each rule-set feature."""
    return _score(spark, root, "pp_packing")


def packing_master_reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every master-carton reading scored on each rule-set feature."""
    return _score(spark, root, "pp_packing_master_readings")


def grading_weight_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each grading reading's weight against its IQR and MAD bounds."""
    t = _tables(spark, root)
    return A.grading_weight_anomalies(t, _table_bounds(t, ["pp_grading_readings"]))


def anomaly_counts_by_feature(spark: SparkSession, root: str) -> DataFrame:
    """Rows flagged per stage table, feature and strategy."""
    t = _tables(spark, root)
    return A.anomaly_counts_by_feature(t, _table_bounds(t, A.SCORED_TABLES))


def cross_stage_threshold_fit(spark: SparkSession, root: str, as_of: str = AS_OF,
                              store: str | None = None) -> DataFrame:
    """Fit IQR and MAD bounds on the three stage-yield frames and store them
    as the current version of their thresholds table."""
    store = store or f"{work_dir(spark)}/thresholds_cross_stage"
    return write_version(A.cross_stage_threshold_fit(_tables(spark, root), as_of), store)


def _reports(spark: SparkSession, root: str, stages, as_of: str = AS_OF,
             t1: str = REPORT_FROM, t2: str = REPORT_TO, operator: str = "inDateRange"):
    t = _tables(spark, root)
    bounds = _yield_bounds(t, as_of, stages)
    settings = [as_of, str(t1), str(t2), operator, rules_to_json(A.R.YIELD_RULES)]

    def report(stage: str) -> DataFrame:
        # The soaking frame is already limited to the sessions before as_of.
        chosen = None if stage == "soaking_yield_data" else operator
        return A.stored_version(t, f"reports/{stage}", settings, YIELD_INPUTS,
                                lambda: A.yield_report(t, stage, bounds, as_of, t1, t2, chosen))

    return {s: report(s) for s in stages}, bounds


def yield_anomaly_reports(spark: SparkSession, root: str, stages=A.R.YIELD_STAGES, as_of: str = AS_OF,
                          t1: str = REPORT_FROM, t2: str = REPORT_TO, operator: str = "inDateRange",
                          out: str | None = None) -> dict[str, DataFrame]:
    """Score the chosen yield stages for the dates that ``operator`` selects, write each
    as a table, CSV and JSON records under ``out``, and return the tables by stage."""
    reports, _ = _reports(spark, root, stages, as_of, t1, t2, operator)
    return A.write_reports(reports, out or fresh_dir(spark, "yield_anomalies"))


def packing_yield_anomalies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Packing-yield anomaly report for packing dates in the report range; the
    reports of all three stages are written under ``out``."""
    return yield_anomaly_reports(spark, root, out=out)["packing_yield_data"]


def grn_grading_yield_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Receipt-to-grading yield anomaly report for grading dates in the report range."""
    reports, _ = _reports(spark, root, ["grn_grading_yield_data"])
    return A.clean_records(reports["grn_grading_yield_data"])


def soaking_yield_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Grading-to-soaking yield anomaly report over the two months before ``AS_OF``."""
    reports, _ = _reports(spark, root, ["soaking_yield_data"])
    return A.clean_records(reports["soaking_yield_data"])


def yield_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagged rows per stage and feature across the three yield reports."""
    reports, bounds = _reports(spark, root, list(A.R.YIELD_STAGES))
    return A.yield_anomaly_counts(reports, bounds)


def anomaly_alert_text(spark: SparkSession, root: str) -> DataFrame:
    """One-line alert per anomalous feature value of the three yield reports."""
    reports, bounds = _reports(spark, root, list(A.R.YIELD_STAGES))
    return A.anomaly_alerts(reports, bounds)


def yield_by_cooking_set_points(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Soaking yield by the set points that lots and sizes were cooked at."""
    return C.yield_by_cooking_set_points(_tables(spark, root), as_of)


def unusual_yield_causes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """How often each farmer, location, plant and month has unusual grading yields."""
    t = _tables(spark, root)
    return CA.unusual_yield_causes(t, [b for b in _yield_bounds(t, as_of, ["grn_grading_yield_data"]) if b.feature == "grading_yield"])


# -------------------------------------------------------------- suppliers --

def supplier_tenure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each farmer's first receipt and whole months of service."""
    return P.supplier_tenure(_tables(spark, root), as_of)


def lot_grading_count(spark: SparkSession, root: str) -> DataFrame:
    """Weight-averaged count per kg of each graded lot, one count per session."""
    return P.lot_grading_count(_tables(spark, root))


def lot_grading_count_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Weight-averaged count per kg of each graded lot, weighted by size grade."""
    return P.lot_grading_count_by_size(_tables(spark, root))


def supplier_metrics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Supplier metrics over the 24 months before ``as_of``."""
    return P.supplier_metrics(_tables(spark, root), as_of)


def supplier_ranking(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """TOPSIS ranking of farmers on eight weighted metrics."""
    return P.supplier_ranking(_tables(spark, root), as_of)


def supplier_ranking_since(spark: SparkSession, root: str, as_of: str = AS_OF,
                           since: str = RANKING_SINCE) -> DataFrame:
    """Supplier ranking over receipts from an exact start date."""
    return P.supplier_ranking(_tables(spark, root), as_of, since=since)


def ranking_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF,
                     history: str | None = None, run_id: str | None = None) -> DataFrame:
    """Append the supplier ranking to the ranking history as one snapshot.

    Every run adds a snapshot of its own. A caller that may have to repeat a
    stopped run passes the same ``run_id``: once committed, it is returned and
    not added again.
    """
    history = history or f"{work_dir(spark)}/ranking_history"
    rows = P.ranking_snapshot_rows(P.supplier_ranking(_tables(spark, root), as_of), now())
    return append_snapshot(rows, history, run_id or uuid.uuid4().hex)


def procurement_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """All-time procurement scorecard per farmer."""
    return P.procurement_scorecard(_tables(spark, root))


def procurement_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight ranking on eleven all-time procurement criteria."""
    return P.procurement_ranking(_tables(spark, root))


def last_month_scorecard(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Procurement scorecard over the month before ``as_of``."""
    return P.last_month_scorecard(_tables(spark, root), as_of)


def last_month_scorecard_with_tenure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Last month's scorecard with each farmer's first receipt and tenure."""
    return P.last_month_scorecard(_tables(spark, root), as_of, with_tenure=True)


def last_month_ranking(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Equal-weight ranking on six criteria of the last month."""
    return P.last_month_ranking(_tables(spark, root), as_of)


def unbeaten_suppliers(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Farmers whom no other farmer beats on all metrics at once."""
    return P.unbeaten_suppliers(_tables(spark, root), as_of)


def largest_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines with the largest received quantity, ties kept."""
    return P.largest_receipt_lines(_tables(spark, root))


# -------------------------------------------------------------- profiling --

def table_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Counts, moments, quartiles, MAD and bounds of each table's features;
    stored with the generation time and the numbers of tables and features."""
    profile = F.table_profiles(_tables(spark, root))
    stored = write_version(F.profile_with_metadata(profile), store or f"{work_dir(spark)}/table_profiles")
    return stored.select(*profile.columns)


def column_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of every numeric column."""
    return F.column_summaries(_tables(spark, root))


def approx_column_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Column summaries with quartiles from a bounded-error sketch."""
    return F.column_summaries(_tables(spark, root), approximate=True)


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of each stage table's features."""
    return F.feature_correlations(_tables(spark, root))


def multivariate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose measures are unusual in combination."""
    return F.multivariate_outliers(_tables(spark, root))


def grading_reading_outlier_factor(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each weighing is among similar ones, by its local outlier factor."""
    readings = _tables(spark, root)["pp_grading_readings"]
    return outlier_factors(readings, ["count", "weight", "crates"]).select("session_id", "sequence_number", "factor")


def soaking_session_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Soaking sessions that ran alike, and those that fit no group."""
    sessions = S.soaking_session_features(_tables(spark, root)["pp_soaking"])
    measures = ["soak_time", "actual_soaking_time_in_minutes", "crate_weight", "soakin_count"]
    return clustered(sessions, measures, "session_id").select("session_id", "role", "cluster")


def receipt_line_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines whose weight, boxes, size and price don't fit together."""
    found = with_envelope(_tables(spark, root)["grn_items"], ["quantity", "received_boxes", "count", "price"])
    return found.select("grn_item_id", "core", "distance", "outlier")


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null values in every column of every table."""
    return F.distinct_value_counts(_tables(spark, root))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency tables of the chosen categorical columns."""
    return F.value_frequencies(_tables(spark, root))


# ------------------------------------------------------------------- lots --

def lot_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Receipt facts of every lot."""
    return L.lot_receipt(_tables(spark, root))


def grading_session_net_weight(spark: SparkSession, root: str) -> DataFrame:
    """Net graded weight and reading count of every grading session."""
    return L.grading_session_net_weight(_tables(spark, root)).drop("crate_weight")


def largest_grading_losses(spark: SparkSession, root: str) -> DataFrame:
    """The 50 lots that lost most weight between receipt and grading."""
    return L.largest_grading_losses(_tables(spark, root))


def lot_grading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Net weight per grading session of each lot, with an array of its bins."""
    t = _tables(spark, root)
    return L.lot_grading_sessions(t, grades=t.optional("pp_grading_grades"))


def lot_soaking(spark: SparkSession, root: str) -> DataFrame:
    """Soaking facts per lot and size."""
    return L.lot_soaking(_tables(spark, root))


def lot_cooking(spark: SparkSession, root: str) -> DataFrame:
    """Cooking sessions per lot with the five newest readings per location."""
    return L.lot_cooking(_tables(spark, root))


def lot_yield(spark: SparkSession, root: str) -> DataFrame:
    """Grading and peeling yield per lot, receipt line, session and size."""
    return L.lot_yield(_tables(spark, root))


def lot_packing_yield(spark: SparkSession, root: str) -> DataFrame:
    """Packing yield of every (unit, SKU) a lot fed through soaking."""
    return L.lot_packing_yield(_tables(spark, root))


def lot_dimension_query(spark: SparkSession, root: str, preset: str | None = None) -> DataFrame:
    """All lot dimension presets over all lots as JSON rows, or the columns of one preset."""
    t = _tables(spark, root)
    return L.lot_dimension_rows(t) if preset is None else L.lot_dimension_query(t, preset)


def _receipt_bounds(t):
    """Bounds for the anomalies of a plant that keeps no anomaly reports."""
    return [] if "anomalies" in t else _table_bounds(t, ["grn_items"])


def lot_active_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Active anomaly records of every lot grouped by their fields, most records first."""
    t = _tables(spark, root)
    return L.active_anomalies(L.anomaly_records(t, _receipt_bounds(t)))


def lot_context(spark: SparkSession, root: str) -> DataFrame:
    """Per-lot context in six sections, for all lots."""
    t = _tables(spark, root)
    return L.lot_context(t, _receipt_bounds(t))


def lot_prompt_text(spark: SparkSession, root: str) -> DataFrame:
    """Each lot's context rendered as text."""
    t = _tables(spark, root)
    return L.lot_prompt_text(L.lot_context(t, _receipt_bounds(t)))


def anomaly_prompt_text(spark: SparkSession, root: str) -> DataFrame:
    """Every anomaly record rendered as text."""
    t = _tables(spark, root)
    return L.anomaly_prompt_text(L.anomaly_records(t, _receipt_bounds(t)))


# ---------------------------------------------------------------- forests --

def grading_forest_training(spark: SparkSession, root: str) -> DataFrame:
    """The stage model: an isolation forest on the combined grading table, as tree nodes."""
    return FO.train_stage_model(_tables(spark, root)).as_table()


def grading_reading_forest(spark: SparkSession, root: str) -> DataFrame:
    """Label every grading reading with a stored isolation forest."""
    return FO.grading_reading_forest(_tables(spark, root), fresh_dir(spark, "grading_forest"))


def stage_model_labels(spark: SparkSession, root: str, since: str = "2026-01-01 00:00:00",
                       store: str | None = None) -> DataFrame:
    """Label the bins graded since a date with the stage model of the sessions before.

    ``store`` is the folder of a model stored earlier; without one it is trained and stored first.
    """
    t = _tables(spark, root)
    if store is None:
        store = fresh_dir(spark, "stage_model")
        FO.store_stage_model(t, since, store)
    return FO.stage_model_labels(t, since, store)


# ----------------------------------------------------------------- safety --

def recall_hold_list(spark: SparkSession, root: str) -> DataFrame:
    """Packing sessions to hold because of a positive antibiotics test."""
    return SA.recall_hold_list(_tables(spark, root))


def cooking_control_record(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures and longest break of every cooking session."""
    return SA.cooking_control_record(_tables(spark, root))


# ---------------------------------------------------------------- tracing --

def packing_cooking_record(spark: SparkSession, root: str) -> DataFrame:
    """The cooking session that last supplied each packing session, and its temperatures."""
    return TR.packing_cooking_record(_tables(spark, root))


def packed_weight_by_lot(spark: SparkSession, root: str) -> DataFrame:
    """The lots that each packing session's weight came from, first in, first out."""
    return TR.packed_weight_by_lot(_tables(spark, root))


def lot_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each lot's weight from receipt to packing; stored as a table."""
    return write_version(TR.lot_ledger(_tables(spark, root)), store or f"{work_dir(spark)}/lot_ledger")


# -------------------------------------------------------------- streaming --

def _stream(spark: SparkSession, root: str, dataset: str, run: str | None) -> DataFrame:
    t = _tables(spark, root)
    bounds = _table_bounds(t, [dataset])
    run = run or fresh_dir(spark, f"scoring_{dataset}")
    return ST.run_until_caught_up(spark, root, dataset, bounds, f"{run}/sink", f"{run}/checkpoint")


def streaming_grading_reading_scoring(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Grading readings scored as they arrive. ``run`` is the folder of the stream's scored rows and
    its position; with the folder of a stopped run the stream goes on from there."""
    return _stream(spark, root, "pp_grading_readings", run)


def streaming_soaking_reading_scoring(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Soaking readings scored as they arrive. ``run`` is the folder of the stream's scored rows and
    its position; with the folder of a stopped run the stream goes on from there."""
    return _stream(spark, root, "pp_soaking_readings", run)


def streaming_grn_item_scoring(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Receipt lines scored as they arrive. ``run`` is the folder of the stream's scored rows and
    its position; with the folder of a stopped run the stream goes on from there."""
    return _stream(spark, root, "grn_items", run)


def streaming_packing_master_scoring(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Master-carton readings scored as they arrive. ``run`` is the folder of the stream's scored rows and
    its position; with the folder of a stopped run the stream goes on from there."""
    return _stream(spark, root, "pp_packing_master_readings", run)


def streaming_packing_output(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Cartons and packed weight per production unit and hour, kept up to date as readings arrive.
    ``run`` is the folder of the figures and the stream's position, as for the scoring streams."""
    run = run or fresh_dir(spark, "packing_output")
    PO.start_output(spark, root, run).awaitTermination()
    return PO.current_output(spark, run)


def streaming_overdue_soaks(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """One alert for every soak that went on past its target time, as sessions arrive.
    ``run`` is the folder of the alerts and the stream's position, as for the scoring streams."""
    run = run or fresh_dir(spark, "overdue_soaks")
    OS.start_alerts(spark, root, run).awaitTermination()
    return OS.alerts(spark, run)


def streaming_grading_yield(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Grading yield per receipt line and session, kept up to date as all three tables arrive.
    ``run`` is the folder of the figures and the streams' positions, as for the scoring streams."""
    run = run or fresh_dir(spark, "grading_yield")
    for query in GY.start_yield(spark, root, run):
        query.awaitTermination()
    return GY.current_yield(spark, run)
