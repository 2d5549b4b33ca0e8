-- Net graded weight and reading count of every grading session (DuckDB dialect).
SELECT g.session_id, g.lot_name, g.created_at,
       CAST(COALESCE(SUM(CAST(r.weight AS DECIMAL(22, 6))), 0)
            - CAST(g.crate_weight AS DECIMAL(22, 6)) * COALESCE(SUM(r.crates), 0) AS DOUBLE) AS net_weight,
       COUNT(r.session_id) AS readings
FROM pp_grading g LEFT JOIN pp_grading_readings r ON r.session_id = g.session_id
GROUP BY g.session_id, g.lot_name, g.created_at, g.crate_weight
