-- Receipt-to-grading yield, tare per reading with crates (DuckDB dialect).
WITH sess AS (
    SELECT session_id,
           SUM(CAST(weight AS DECIMAL(22, 6))) AS w,
           COUNT(crates) AS n,
           string_agg(DISTINCT sale_order, ', ' ORDER BY sale_order) AS orders
    FROM pp_grading_readings GROUP BY session_id
), hl AS (
    SELECT gi.grn_id, g.lot_name, gi.count AS hon_count, gi.quantity AS hon_weight,
           s.w - CAST(g.crate_weight AS DECIMAL(22, 6)) * s.n AS net, s.orders
    FROM grn_items gi
    JOIN pp_grading g ON gi.plant_lot_number = g.lot_name
    LEFT JOIN sess s ON s.session_id = g.session_id
)
SELECT gi.plant_lot_number, ii.expected_count AS indent_count, ii.expected_qty AS indent_quantity,
       0 AS indent_yield, gi.quantity AS grn_quantity, gi.count AS grn_count,
       CAST(hl.net AS DOUBLE) / NULLIF(hl.hon_weight, 0) * 100 AS grading_yield,
       hl.orders AS grading_sale_orders, CAST(floor(hl.net) AS BIGINT) AS hl_weight,
       hl.hon_count, hl.hon_weight, i.indent_id, g.grn_id, i.created_at AS indent_created_at
FROM indent i
LEFT JOIN indent_items ii ON i.indent_id = ii.indent_id
LEFT JOIN grn_items gi ON ii.indent_item_id = gi.indent_item_id AND i.indent_id = gi.indent_id
LEFT JOIN grn g ON gi.grn_id = g.grn_id
LEFT JOIN hl ON gi.grn_id = hl.grn_id AND hl.lot_name = gi.plant_lot_number
