-- Procurement scorecard over receipts dated from 2026-06-01, with grading yield (DuckDB dialect).
WITH sess AS (
    SELECT session_id, SUM(CAST(weight AS DECIMAL(22, 6))) AS w, COUNT(crates) AS n
    FROM pp_grading_readings GROUP BY session_id
), hl AS (
    SELECT gi.grn_id,
           CAST(s.w - CAST(g.crate_weight AS DECIMAL(22, 6)) * s.n AS DOUBLE) / NULLIF(gi.quantity, 0) * 100 AS grading_yield
    FROM grn_items gi JOIN pp_grading g ON gi.plant_lot_number = g.lot_name
    LEFT JOIN sess s ON s.session_id = g.session_id
)
SELECT ii.farmer,
       AVG(trunc((epoch_us(g.grn_date) - epoch_us(i.indent_date)) / 3600000000.0)) AS avg_time_to_grn,
       SUM(gi.quantity) AS total_actual_quantity,
       AVG(ABS(gi.quantity - ii.expected_qty)) AS avg_quantity_variance,
       NULLIF(array_to_string(list_sort(list_distinct(list(i.indent_id))), ','), '') AS indent_ids,
       COUNT(DISTINCT i.indent_id) AS indent_count,
       NULLIF(array_to_string(list_sort(list_distinct(list(gi.plant_lot_number))), ','), '') AS plant_lot_numbers,
       COUNT(DISTINCT gi.plant_lot_number) AS lots_supplied,
       AVG(hl.grading_yield) AS avg_grading_yield
FROM indent_items ii
JOIN indent i ON ii.indent_id = i.indent_id
LEFT JOIN grn g ON g.indent_no = i.indent_id
LEFT JOIN grn_items gi ON gi.grn_id = g.grn_id
LEFT JOIN hl ON hl.grn_id = gi.grn_id
WHERE g.grn_date >= TIMESTAMP '2026-06-01 00:00:00' AND ii.farmer IS NOT NULL
GROUP BY ii.farmer
