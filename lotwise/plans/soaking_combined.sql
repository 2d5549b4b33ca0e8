-- Soaking lots with their session header and tub readings (DuckDB dialect).
SELECT l.session_id, l.lot_number, l.grading_lot_id AS session_id_at_grading_stage,
       l.count AS shrimp_count_per_pound_during_grading_stage,
       s.tenant_id, s.tub_number, s.sale_order, s.sku, s.additives, s.soak_started_at,
       s.closed_at AS soaking_closed_at, s.soak_time AS desired_soaking_time_in_minutes,
       s.status AS soaking_status, s.crate_weight, s.brand, s.process_type, s.soakin_count,
       r.sequence_number AS soaking_reading_sequence_number, r.weight AS weight_in_kg,
       r.crates AS crate_count, r.location_id AS soaking_reading_location_id,
       r.location_name AS soaking_reading_location_name,
       r.created_at AS soaking_reading_created_date, r.epoch AS soaking_reading_epoch,
       r.epoch_date AS soaking_reading_epoch_date
FROM pp_soaking_lot l
JOIN pp_soaking s ON s.session_id = l.session_id
JOIN pp_soaking_readings r ON r.session_id = s.session_id AND r.tub_number = s.tub_number
WHERE l.grading_lot_id > 4144 AND r.tub_number IS NOT NULL AND r.tub_number <> 0
