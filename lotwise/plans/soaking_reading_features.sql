-- Average weight per crate of each soaking reading (DuckDB dialect).
SELECT session_id, tub_number, sequence_number, weight, crates,
       weight / NULLIF(crates, 0) AS average_weight_per_crate_in_kg
FROM pp_soaking_readings
