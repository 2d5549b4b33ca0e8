-- Actual soak time per soaking session, in fractional minutes (DuckDB dialect).
SELECT session_id, unit_id, soak_time, crate_weight, soakin_count,
       (epoch_us(closed_at) - epoch_us(soak_started_at)) / 60000000.0 AS actual_soaking_time_in_minutes
FROM pp_soaking
