-- Weight-averaged count per kg per lot, one count per grading session (DuckDB dialect).
WITH per AS (
    SELECT g.lot_name, SUM(r.weight) - g.crate_weight * SUM(r.crates) AS net,
           first(r.count ORDER BY r.sequence_number, r.count NULLS LAST) AS cnt
    FROM pp_grading g LEFT JOIN pp_grading_readings r ON r.session_id = g.session_id
    GROUP BY g.session_id, g.lot_name, g.crate_weight
)
SELECT lot_name,
       SUM(CASE WHEN net IS NOT NULL AND cnt IS NOT NULL THEN net * cnt * 2.20462 END)
         / NULLIF(SUM(CASE WHEN net IS NOT NULL AND cnt IS NOT NULL THEN net END), 0) AS grading_count_per_kg
FROM per GROUP BY lot_name
