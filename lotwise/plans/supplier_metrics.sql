-- Supplier metrics over receipts dated from 2024-07-01 (DuckDB dialect).
WITH sess AS (
    SELECT session_id, SUM(CAST(weight AS DECIMAL(22, 6))) AS w, COUNT(crates) AS n
    FROM pp_grading_readings GROUP BY session_id
), hl AS (
    SELECT gi.grn_item_id,
           CAST(s.w - CAST(g.crate_weight AS DECIMAL(22, 6)) * s.n AS DOUBLE) / NULLIF(gi.quantity, 0) * 100 AS grading_yield
    FROM grn_items gi JOIN pp_grading g ON gi.plant_lot_number = g.lot_name
    LEFT JOIN sess s ON s.session_id = g.session_id
), per AS (
    SELECT g.lot_name, SUM(r.weight) - g.crate_weight * SUM(r.crates) AS net,
           first(r.count ORDER BY r.sequence_number, r.count NULLS LAST) AS cnt
    FROM pp_grading g LEFT JOIN pp_grading_readings r ON r.session_id = g.session_id
    GROUP BY g.session_id, g.lot_name, g.crate_weight
), gc AS (
    SELECT lot_name,
           SUM(CASE WHEN net IS NOT NULL AND cnt IS NOT NULL THEN net * cnt * 2.20462 END)
             / NULLIF(SUM(CASE WHEN net IS NOT NULL AND cnt IS NOT NULL THEN net END), 0) AS gc
    FROM per GROUP BY lot_name
), tenure AS (
    SELECT ii.farmer, MIN(g.created_at) AS first_grn_date,
           date_sub('month', MIN(g.created_at), TIMESTAMP '2026-07-01 00:00:00') AS months
    FROM grn g JOIN indent_items ii ON g.indent_no = ii.indent_id
    WHERE ii.farmer IS NOT NULL GROUP BY ii.farmer
), m AS (
    SELECT ii.farmer,
           AVG(trunc((epoch_us(g.grn_date) - epoch_us(i.indent_date)) / 3600000000.0)) AS avg_time_to_grn,
           SUM(gi.quantity) AS total_actual_quantity,
           AVG(ABS(gi.quantity - ii.expected_qty)) AS avg_quantity_variance,
           AVG(ABS(gi.count - ii.expected_count)) AS abs_avg_count_variance_indent_grn,
           AVG(gc.gc) AS avg_shrimp_count_at_grading,
           AVG(gc.gc - gi.count) AS avg_count_variance_grn_grading,
           COUNT(DISTINCT i.indent_id) AS indent_count,
           AVG(hl.grading_yield) AS avg_grading_yield
    FROM indent_items ii
    LEFT JOIN grn_items gi ON gi.indent_item_id = ii.indent_item_id
    LEFT JOIN indent i ON ii.indent_id = i.indent_id
    LEFT JOIN grn g ON g.grn_id = gi.grn_id
    LEFT JOIN hl ON hl.grn_item_id = gi.grn_item_id
    LEFT JOIN gc ON gc.lot_name = gi.plant_lot_number
    WHERE g.grn_date >= TIMESTAMP '2024-07-01 00:00:00' AND ii.farmer IS NOT NULL
    GROUP BY ii.farmer
)
SELECT m.farmer, t.first_grn_date, t.months AS farmer_service_period_in_months, m.avg_time_to_grn,
       m.total_actual_quantity, m.avg_quantity_variance, m.abs_avg_count_variance_indent_grn,
       m.avg_shrimp_count_at_grading, m.avg_count_variance_grn_grading, m.indent_count,
       m.avg_grading_yield
FROM m LEFT JOIN tenure t ON t.farmer = m.farmer
