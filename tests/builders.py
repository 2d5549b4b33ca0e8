"""Small hand-made tables with the plant's schemas, for worked examples."""

from __future__ import annotations

import datetime as dt

from lotwise.sources.tables import SCHEMAS, Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def one_lot(spark) -> Tables:
    """One lot followed from purchase to packing.

    Farmer 560 is asked for 5000 kg at count 65; 4628 kg at count 71 arrive.
    One grading session (crate weight 3) weighs five size grades; one soaking
    session soaks the count-38 grade; one packing session packs that unit and
    SKU in 6x2 cartons of net weight 2 with a blank purchase order.
    """
    grading = [(38, 930.72, 27), (47, 1921.34, 54), (59, 461.44, 14), (74, 156.38, 5), (120, 14.86, 1)]
    frames = {
        "indent": frame(spark, "indent", [
            {"indent_id": 1, "indent_date": ts("2025-07-01 06:00:00"), "created_at": ts("2025-07-01 06:00:00")}]),
        "indent_items": frame(spark, "indent_items", [
            {"indent_item_id": 11, "indent_id": 1, "farmer": 560, "expected_count": 65.0,
             "expected_qty": 5000.0, "created_at": ts("2025-07-01 06:00:00")}]),
        "grn": frame(spark, "grn", [
            {"grn_id": 21, "indent_no": 1, "grn_date": ts("2025-07-01 18:30:00"),
             "created_at": ts("2025-07-01 18:30:00")}]),
        "grn_items": frame(spark, "grn_items", [
            {"grn_item_id": 31, "grn_id": 21, "indent_id": 1, "indent_item_id": 11, "lot_number": "F1",
             "plant_lot_number": "PL1", "quantity": 4628.0, "count": 71.0,
             "created_at": ts("2025-07-01 18:30:00")}]),
        "pp_grading": frame(spark, "pp_grading", [
            {"session_id": 5000, "lot_id": 1, "lot_name": "PL1", "crate_weight": 3.0, "status": "CLOSED",
             "tenant_id": "T", "location_id": "L", "created_at": ts("2025-07-02 08:00:00")}]),
        "pp_grading_readings": frame(spark, "pp_grading_readings", [
            {"session_id": 5000, "bin_number": i + 1, "sequence_number": i + 1, "sale_order": "SO1",
             "count": float(c), "weight": w, "crates": k, "location_id": "L", "location_name": "line",
             "epoch_date": ts(f"2025-07-02 09:0{i}:00"), "created_at": ts(f"2025-07-02 09:0{i}:00")}
            for i, (c, w, k) in enumerate(grading)]),
        "pp_soaking": frame(spark, "pp_soaking", [
            {"session_id": 7000, "tenant_id": "T", "unit_id": "U1", "tub_number": 1, "sale_order": "SO1",
             "sku": "SKU1", "brand": "B", "process_type": "SOAK", "status": "CLOSED",
             "soak_started_at": ts("2025-07-02 12:00:00"), "closed_at": ts("2025-07-02 13:30:30"),
             "soak_time": 90.0, "crate_weight": 2.0, "created_at": ts("2025-07-02 12:00:00")}]),
        "pp_soaking_lot": frame(spark, "pp_soaking_lot", [
            {"session_id": 7000, "lot_number": "PL1", "grading_lot_id": 5000, "count": 38.0,
             "created_at": ts("2025-07-02 12:00:00")}]),
        "pp_soaking_readings": frame(spark, "pp_soaking_readings", [
            {"session_id": 7000, "tub_number": 1, "sequence_number": 1, "weight": 900.5, "crates": 25,
             "location_id": "L", "location_name": "tub", "epoch_date": ts("2025-07-02 13:00:00"),
             "created_at": ts("2025-07-02 13:00:00")}]),
        "pp_packing": frame(spark, "pp_packing", [
            {"session_id": 9000, "unit_id": "U1", "product_sku": "SKU1", "customer_po": "  ",
             "packing_style": "6x2", "net_weight": 2.0, "created_at": ts("2025-07-03 08:00:00")}]),
        "pp_packing_master_readings": frame(spark, "pp_packing_master_readings", [
            {"session_id": 9000, "unit_id": "U1", "sequence_number": i, "weight": 12.1,
             "created_at": ts("2025-07-03 09:00:00")} for i in range(60)]),
        "pp_packing_reading": frame(spark, "pp_packing_reading", [
            {"id": 1, "session_id": 9000, "unit_id": "U1", "created_at": ts("2025-07-03 09:00:00")}]),
    }
    return Tables.of(spark, frames)
