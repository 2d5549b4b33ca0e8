"""Hold lists, cooking records, grading losses and reported anomalies on rows made for
the test."""

from __future__ import annotations

import json

from lotwise import jobs
from lotwise.plans import safety
from lotwise.sources.tables import Tables
from tests.builders import frame, ts


def test_recall_hold_list(spark):
    soaked = ts("2025-03-01 23:00:00")
    t = Tables.of(spark, {
        "grn_items": frame(spark, "grn_items", [
            {"plant_lot_number": "pl1 ", "antibiotic_test": 1.0}, {"plant_lot_number": "PL1", "antibiotic_test": 0.0},
            {"plant_lot_number": "PL2", "antibiotic_test": 0.0}, {"plant_lot_number": None, "antibiotic_test": 1.0}]),
        "pp_soaking_lot": frame(spark, "pp_soaking_lot", [
            {"session_id": 1, "lot_number": "PL1"}, {"session_id": 2, "lot_number": "PL2"}]),
        "pp_soaking": frame(spark, "pp_soaking", [
            {"session_id": i, "unit_id": "U", "sku": f"S{i}", "created_at": soaked} for i in (1, 2)]),
        "pp_packing": frame(spark, "pp_packing", [
            {"session_id": i, "unit_id": "U", "product_sku": sku, "customer_po": po, "created_at": ts(at)}
            for i, sku, po, at in [(10, "S1", " P", "2025-03-01 23:00:00"), (11, "S1", " ", "2025-03-08 23:00:00"),
                                   (12, "S1", None, "2025-03-08 23:00:01"), (13, "S1", None, "2025-03-01 22:59:59"),
                                   (14, "S2", None, "2025-03-02 00:00:00")]]),
        "pp_packing_master_readings": frame(spark, "pp_packing_master_readings", [
            {"session_id": 10, "unit_id": "U", "sequence_number": 1}] * 2 + [{"session_id": 10, "unit_id": "V", "sequence_number": 1},
                                                                              {"session_id": 10, "unit_id": "U"}])})
    rows = {r["session_id"]: r for r in safety.recall_hold_list(t).collect()}
    assert set(rows) == {10, 11}
    assert (rows[10]["customer_po"], rows[10]["positive_lots"], rows[10]["cartons"]) == ("P", ["PL1"], 2)
    assert (rows[11]["customer_po"], rows[11]["cartons"]) == ("DUMMY", 0)


def test_cooking_control_record(spark):
    readings = [(1, 1, "00:00", 80.0), (1, 1, "00:10", 79.0), (1, 1, "00:10", 95.0), (1, 1, "00:20", 95.0), (1, 1, "00:50", 70.0),
                (1, 1, "00:50", 70.0), (1, 2, "01:00", 5.0), (1, 2, "01:05", 3.0), (1, 1, "01:10", None), (2, 1, "00:00", 10.0),
                (1, 3, "00:00", 0.0)]
    t = Tables.of(spark, {
        "pp_cooking": frame(spark, "pp_cooking", [{"session_id": 1, "cooking_temp": 90.0, "chilling_temp": 4.0},
                                                  {"session_id": 2}, {"session_id": 3, "cooking_temp": 90.0}]),
        "pp_cooking_readings": frame(spark, "pp_cooking_readings", [
            {"session_id": s, "temperature_type": kind, "location_id": "L", "temperature": value,
             "epoch_date": ts(f"2025-01-01 {at}:00")} for s, kind, at, value in readings])})
    rows = {r["session_id"]: tuple(r)[1:] for r in safety.cooking_control_record(t).collect()}
    assert rows == {1: (5, 3, 70.0, 2, 1, 5.0, 600.0), 2: (1, 0, 10.0, 0, 0, None, 0.0), 3: (0, 0, None, 0, 0, None, 0.0)}


def test_text_of_every_anomaly_record(spark, tmp_path):
    frame(spark, "anomalies", [
        {"anomaly_id": 1, "title": "Low yield", "process_stage": "soaking", "lot_number": "A", "message": "Yield is low",
         "anomaly_severity": "high"},
        {"anomaly_id": 2, "title": "Late", "process_stage": "grn"}]).write.parquet(str(tmp_path / "anomalies.parquet"))
    assert {tuple(r) for r in jobs.anomaly_prompt_text(spark, str(tmp_path)).collect()} == {
        ("A", "Anomaly in soaking for lot A: Yield is low (Low yield, severity high)."),
        (None, "Anomaly in grn for lot unknown: unknown (Late, severity unknown).")}


def test_stored_model_labels_later_bins(spark, sf001):
    labels = jobs.stage_model_labels(spark, sf001)
    scored = labels.where("anomaly_score is not null")
    assert scored.where("anomaly_score <= 0 or anomaly_score > 1").count() == 0
    assert 0 < scored.where("label = -1").count() < 0.1 * scored.count()
