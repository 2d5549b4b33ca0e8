-- Weight-averaged count per kg per lot, each size grade weighted by its net weight (DuckDB dialect).
WITH per AS (
    SELECT g.lot_name, r.count AS cnt, SUM(r.weight) - g.crate_weight * SUM(r.crates) AS net
    FROM pp_grading g LEFT JOIN pp_grading_readings r ON r.session_id = g.session_id AND r.count IS NOT NULL
    GROUP BY g.session_id, g.lot_name, g.crate_weight, r.count
)
SELECT lot_name,
       SUM(CASE WHEN net IS NOT NULL AND cnt IS NOT NULL THEN net * cnt * 2.20462 END)
         / NULLIF(SUM(CASE WHEN net IS NOT NULL AND cnt IS NOT NULL THEN net END), 0) AS grading_count_per_kg
FROM per GROUP BY lot_name
