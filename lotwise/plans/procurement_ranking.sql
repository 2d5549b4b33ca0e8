-- Equal-weight ranking on eleven all-time procurement criteria (DuckDB dialect).
WITH m AS (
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
), st AS (SELECT AVG(CAST(total_expected_qty AS DOUBLE)) AS mean0, AVG(CAST(total_actual_quantity AS DOUBLE)) AS mean1, AVG(CAST(avg_received_boxes AS DOUBLE)) AS mean2, AVG(CAST(indent_count AS DOUBLE)) AS mean3, AVG(CAST(grn_count AS DOUBLE)) AS mean4, AVG(CAST(indent_item_count AS DOUBLE)) AS mean5, AVG(CAST(grn_item_count AS DOUBLE)) AS mean6, AVG(CAST(avg_time_to_grn AS DOUBLE)) AS mean7, AVG(CAST(avg_expected_price AS DOUBLE)) AS mean8, AVG(CAST(avg_quantity_variance AS DOUBLE)) AS mean9, AVG(CAST(avg_expected_count_variance AS DOUBLE)) AS mean10 FROM m),
imp AS (SELECT m.*, COALESCE(CAST(total_expected_qty AS DOUBLE), st.mean0) AS x0, COALESCE(CAST(total_actual_quantity AS DOUBLE), st.mean1) AS x1, COALESCE(CAST(avg_received_boxes AS DOUBLE), st.mean2) AS x2, COALESCE(CAST(indent_count AS DOUBLE), st.mean3) AS x3, COALESCE(CAST(grn_count AS DOUBLE), st.mean4) AS x4, COALESCE(CAST(indent_item_count AS DOUBLE), st.mean5) AS x5, COALESCE(CAST(grn_item_count AS DOUBLE), st.mean6) AS x6, COALESCE(CAST(avg_time_to_grn AS DOUBLE), st.mean7) AS x7, COALESCE(CAST(avg_expected_price AS DOUBLE), st.mean8) AS x8, COALESCE(CAST(avg_quantity_variance AS DOUBLE), st.mean9) AS x9, COALESCE(CAST(avg_expected_count_variance AS DOUBLE), st.mean10) AS x10 FROM m, st),
nrm AS (SELECT sqrt(SUM(x0 * x0)) AS norm0, sqrt(SUM(x1 * x1)) AS norm1, sqrt(SUM(x2 * x2)) AS norm2, sqrt(SUM(x3 * x3)) AS norm3, sqrt(SUM(x4 * x4)) AS norm4, sqrt(SUM(x5 * x5)) AS norm5, sqrt(SUM(x6 * x6)) AS norm6, sqrt(SUM(x7 * x7)) AS norm7, sqrt(SUM(x8 * x8)) AS norm8, sqrt(SUM(x9 * x9)) AS norm9, sqrt(SUM(x10 * x10)) AS norm10 FROM imp),
v AS (SELECT imp.*, CASE WHEN nrm.norm0 > 0 THEN x0 / nrm.norm0 * 0.09090909090909091 ELSE 0.0 END AS v0, CASE WHEN nrm.norm1 > 0 THEN x1 / nrm.norm1 * 0.09090909090909091 ELSE 0.0 END AS v1, CASE WHEN nrm.norm2 > 0 THEN x2 / nrm.norm2 * 0.09090909090909091 ELSE 0.0 END AS v2, CASE WHEN nrm.norm3 > 0 THEN x3 / nrm.norm3 * 0.09090909090909091 ELSE 0.0 END AS v3, CASE WHEN nrm.norm4 > 0 THEN x4 / nrm.norm4 * 0.09090909090909091 ELSE 0.0 END AS v4, CASE WHEN nrm.norm5 > 0 THEN x5 / nrm.norm5 * 0.09090909090909091 ELSE 0.0 END AS v5, CASE WHEN nrm.norm6 > 0 THEN x6 / nrm.norm6 * 0.09090909090909091 ELSE 0.0 END AS v6, CASE WHEN nrm.norm7 > 0 THEN x7 / nrm.norm7 * 0.09090909090909091 ELSE 0.0 END AS v7, CASE WHEN nrm.norm8 > 0 THEN x8 / nrm.norm8 * 0.09090909090909091 ELSE 0.0 END AS v8, CASE WHEN nrm.norm9 > 0 THEN x9 / nrm.norm9 * 0.09090909090909091 ELSE 0.0 END AS v9, CASE WHEN nrm.norm10 > 0 THEN x10 / nrm.norm10 * 0.09090909090909091 ELSE 0.0 END AS v10 FROM imp, nrm),
ideal AS (SELECT MAX(v0) AS best0, MIN(v0) AS worst0, MAX(v1) AS best1, MIN(v1) AS worst1, MAX(v2) AS best2, MIN(v2) AS worst2, MAX(v3) AS best3, MIN(v3) AS worst3, MAX(v4) AS best4, MIN(v4) AS worst4, MAX(v5) AS best5, MIN(v5) AS worst5, MAX(v6) AS best6, MIN(v6) AS worst6, MIN(v7) AS best7, MAX(v7) AS worst7, MIN(v8) AS best8, MAX(v8) AS worst8, MIN(v9) AS best9, MAX(v9) AS worst9, MIN(v10) AS best10, MAX(v10) AS worst10 FROM v),
d AS (SELECT v.*, sqrt(power(v0 - best0, 2) + power(v1 - best1, 2) + power(v2 - best2, 2) + power(v3 - best3, 2) + power(v4 - best4, 2) + power(v5 - best5, 2) + power(v6 - best6, 2) + power(v7 - best7, 2) + power(v8 - best8, 2) + power(v9 - best9, 2) + power(v10 - best10, 2)) AS d_best, sqrt(power(v0 - worst0, 2) + power(v1 - worst1, 2) + power(v2 - worst2, 2) + power(v3 - worst3, 2) + power(v4 - worst4, 2) + power(v5 - worst5, 2) + power(v6 - worst6, 2) + power(v7 - worst7, 2) + power(v8 - worst8, 2) + power(v9 - worst9, 2) + power(v10 - worst10, 2)) AS d_worst FROM v, ideal),
c AS (SELECT d.*, CASE WHEN d_best + d_worst = 0 THEN 0.0 ELSE d_worst / (d_best + d_worst) END AS relative_closeness FROM d)
SELECT farmer, total_expected_qty, total_actual_quantity, avg_received_boxes, indent_count, grn_count, indent_item_count, grn_item_count, avg_time_to_grn, avg_expected_price, avg_quantity_variance, avg_expected_count_variance, relative_closeness,
       rank() OVER (ORDER BY round(relative_closeness, 12) DESC)
         + (COUNT(*) OVER (PARTITION BY round(relative_closeness, 12)) - 1) / 2.0 AS rank
FROM c
