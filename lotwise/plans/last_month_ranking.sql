-- Equal-weight ranking on six criteria of receipts from 2026-06-01 (DuckDB dialect).
WITH m AS (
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
), st AS (SELECT AVG(CAST(total_actual_quantity AS DOUBLE)) AS mean0, AVG(CAST(lots_supplied AS DOUBLE)) AS mean1, AVG(CAST(avg_grading_yield AS DOUBLE)) AS mean2, AVG(CAST(indent_count AS DOUBLE)) AS mean3, AVG(CAST(avg_time_to_grn AS DOUBLE)) AS mean4, AVG(CAST(avg_quantity_variance AS DOUBLE)) AS mean5 FROM m),
imp AS (SELECT m.*, COALESCE(CAST(total_actual_quantity AS DOUBLE), st.mean0) AS x0, COALESCE(CAST(lots_supplied AS DOUBLE), st.mean1) AS x1, COALESCE(CAST(avg_grading_yield AS DOUBLE), st.mean2) AS x2, COALESCE(CAST(indent_count AS DOUBLE), st.mean3) AS x3, COALESCE(CAST(avg_time_to_grn AS DOUBLE), st.mean4) AS x4, COALESCE(CAST(avg_quantity_variance AS DOUBLE), st.mean5) AS x5 FROM m, st),
nrm AS (SELECT sqrt(SUM(x0 * x0)) AS norm0, sqrt(SUM(x1 * x1)) AS norm1, sqrt(SUM(x2 * x2)) AS norm2, sqrt(SUM(x3 * x3)) AS norm3, sqrt(SUM(x4 * x4)) AS norm4, sqrt(SUM(x5 * x5)) AS norm5 FROM imp),
v AS (SELECT imp.*, CASE WHEN nrm.norm0 > 0 THEN x0 / nrm.norm0 * 0.16666666666666666 ELSE 0.0 END AS v0, CASE WHEN nrm.norm1 > 0 THEN x1 / nrm.norm1 * 0.16666666666666666 ELSE 0.0 END AS v1, CASE WHEN nrm.norm2 > 0 THEN x2 / nrm.norm2 * 0.16666666666666666 ELSE 0.0 END AS v2, CASE WHEN nrm.norm3 > 0 THEN x3 / nrm.norm3 * 0.16666666666666666 ELSE 0.0 END AS v3, CASE WHEN nrm.norm4 > 0 THEN x4 / nrm.norm4 * 0.16666666666666666 ELSE 0.0 END AS v4, CASE WHEN nrm.norm5 > 0 THEN x5 / nrm.norm5 * 0.16666666666666666 ELSE 0.0 END AS v5 FROM imp, nrm),
ideal AS (SELECT MAX(v0) AS best0, MIN(v0) AS worst0, MAX(v1) AS best1, MIN(v1) AS worst1, MAX(v2) AS best2, MIN(v2) AS worst2, MAX(v3) AS best3, MIN(v3) AS worst3, MIN(v4) AS best4, MAX(v4) AS worst4, MIN(v5) AS best5, MAX(v5) AS worst5 FROM v),
d AS (SELECT v.*, sqrt(power(v0 - best0, 2) + power(v1 - best1, 2) + power(v2 - best2, 2) + power(v3 - best3, 2) + power(v4 - best4, 2) + power(v5 - best5, 2)) AS d_best, sqrt(power(v0 - worst0, 2) + power(v1 - worst1, 2) + power(v2 - worst2, 2) + power(v3 - worst3, 2) + power(v4 - worst4, 2) + power(v5 - worst5, 2)) AS d_worst FROM v, ideal),
c AS (SELECT d.*, CASE WHEN d_best + d_worst = 0 THEN 0.0 ELSE d_worst / (d_best + d_worst) END AS relative_closeness FROM d)
SELECT farmer, total_actual_quantity, lots_supplied, avg_grading_yield, indent_count, avg_time_to_grn, avg_quantity_variance, relative_closeness,
       rank() OVER (ORDER BY round(relative_closeness, 12) DESC)
         + (COUNT(*) OVER (PARTITION BY round(relative_closeness, 12)) - 1) / 2.0 AS rank
FROM c
