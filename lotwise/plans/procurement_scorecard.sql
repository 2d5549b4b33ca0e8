-- All-time procurement scorecard per farmer (DuckDB dialect).
SELECT ii.farmer,
       AVG(trunc((epoch_us(g.grn_date) - epoch_us(i.indent_date)) / 3600000000.0)) AS avg_time_to_grn,
       SUM(ii.expected_qty) AS total_expected_qty,
       AVG(ii.expected_price) AS avg_expected_price,
       SUM(gi.quantity) AS total_actual_quantity,
       AVG(gi.price) AS avg_actual_price,
       AVG(gi.received_boxes) AS avg_received_boxes,
       AVG(ABS(gi.quantity - ii.expected_qty)) AS avg_quantity_variance,
       AVG(gi.price - ii.expected_price) AS avg_price_variance,
       AVG(ABS(gi.count - ii.expected_count)) AS avg_expected_count_variance,
       NULLIF(array_to_string(list_sort(list_distinct(list(i.indent_id))), ','), '') AS indent_ids,
       NULLIF(array_to_string(list_sort(list_distinct(list(ii.indent_item_id))), ','), '') AS indent_item_ids,
       NULLIF(array_to_string(list_sort(list_distinct(list(g.grn_id))), ','), '') AS grn_ids,
       NULLIF(array_to_string(list_sort(list_distinct(list(gi.grn_item_id))), ','), '') AS grn_item_ids,
       COUNT(DISTINCT i.indent_id) AS indent_count,
       COUNT(DISTINCT g.grn_id) AS grn_count,
       COUNT(DISTINCT gi.indent_item_id) AS indent_item_count,
       COUNT(DISTINCT gi.grn_item_id) AS grn_item_count,
       COUNT(DISTINCT gi.plant_lot_number) AS lots_supplied
FROM indent_items ii
JOIN indent i ON ii.indent_id = i.indent_id
LEFT JOIN grn g ON g.indent_no = i.indent_id
LEFT JOIN grn_items gi ON gi.grn_id = g.grn_id
WHERE ii.farmer IS NOT NULL
GROUP BY ii.farmer
