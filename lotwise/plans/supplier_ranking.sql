-- Supplier ranking on eight weighted metrics over receipts from 2024-07-01 (DuckDB dialect).
WITH m AS (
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
), st AS (SELECT AVG(CAST(farmer_service_period_in_months AS DOUBLE)) AS mean0, AVG(CAST(avg_time_to_grn AS DOUBLE)) AS mean1, AVG(CAST(total_actual_quantity AS DOUBLE)) AS mean2, AVG(CAST(avg_quantity_variance AS DOUBLE)) AS mean3, AVG(CAST(abs_avg_count_variance_indent_grn AS DOUBLE)) AS mean4, AVG(CAST(avg_count_variance_grn_grading AS DOUBLE)) AS mean5, AVG(CAST(indent_count AS DOUBLE)) AS mean6, AVG(CAST(avg_grading_yield AS DOUBLE)) AS mean7 FROM m),
imp AS (SELECT m.*, COALESCE(CAST(farmer_service_period_in_months AS DOUBLE), st.mean0) AS x0, COALESCE(CAST(avg_time_to_grn AS DOUBLE), st.mean1) AS x1, COALESCE(CAST(total_actual_quantity AS DOUBLE), st.mean2) AS x2, COALESCE(CAST(avg_quantity_variance AS DOUBLE), st.mean3) AS x3, COALESCE(CAST(abs_avg_count_variance_indent_grn AS DOUBLE), st.mean4) AS x4, COALESCE(CAST(avg_count_variance_grn_grading AS DOUBLE), st.mean5) AS x5, COALESCE(CAST(indent_count AS DOUBLE), st.mean6) AS x6, COALESCE(CAST(avg_grading_yield AS DOUBLE), st.mean7) AS x7 FROM m, st),
nrm AS (SELECT sqrt(SUM(x0 * x0)) AS norm0, sqrt(SUM(x1 * x1)) AS norm1, sqrt(SUM(x2 * x2)) AS norm2, sqrt(SUM(x3 * x3)) AS norm3, sqrt(SUM(x4 * x4)) AS norm4, sqrt(SUM(x5 * x5)) AS norm5, sqrt(SUM(x6 * x6)) AS norm6, sqrt(SUM(x7 * x7)) AS norm7 FROM imp),
v AS (SELECT imp.*, CASE WHEN nrm.norm0 > 0 THEN x0 / nrm.norm0 * 0.15789473684210525 ELSE 0.0 END AS v0, CASE WHEN nrm.norm1 > 0 THEN x1 / nrm.norm1 * 0.05263157894736842 ELSE 0.0 END AS v1, CASE WHEN nrm.norm2 > 0 THEN x2 / nrm.norm2 * 0.15789473684210525 ELSE 0.0 END AS v2, CASE WHEN nrm.norm3 > 0 THEN x3 / nrm.norm3 * 0.05263157894736842 ELSE 0.0 END AS v3, CASE WHEN nrm.norm4 > 0 THEN x4 / nrm.norm4 * 0.15789473684210525 ELSE 0.0 END AS v4, CASE WHEN nrm.norm5 > 0 THEN x5 / nrm.norm5 * 0.15789473684210525 ELSE 0.0 END AS v5, CASE WHEN nrm.norm6 > 0 THEN x6 / nrm.norm6 * 0.10526315789473684 ELSE 0.0 END AS v6, CASE WHEN nrm.norm7 > 0 THEN x7 / nrm.norm7 * 0.15789473684210525 ELSE 0.0 END AS v7 FROM imp, nrm),
ideal AS (SELECT MAX(v0) AS best0, MIN(v0) AS worst0, MIN(v1) AS best1, MAX(v1) AS worst1, MAX(v2) AS best2, MIN(v2) AS worst2, MIN(v3) AS best3, MAX(v3) AS worst3, MIN(v4) AS best4, MAX(v4) AS worst4, MIN(v5) AS best5, MAX(v5) AS worst5, MAX(v6) AS best6, MIN(v6) AS worst6, MAX(v7) AS best7, MIN(v7) AS worst7 FROM v),
d AS (SELECT v.*, sqrt(power(v0 - best0, 2) + power(v1 - best1, 2) + power(v2 - best2, 2) + power(v3 - best3, 2) + power(v4 - best4, 2) + power(v5 - best5, 2) + power(v6 - best6, 2) + power(v7 - best7, 2)) AS d_best, sqrt(power(v0 - worst0, 2) + power(v1 - worst1, 2) + power(v2 - worst2, 2) + power(v3 - worst3, 2) + power(v4 - worst4, 2) + power(v5 - worst5, 2) + power(v6 - worst6, 2) + power(v7 - worst7, 2)) AS d_worst FROM v, ideal),
c AS (SELECT d.*, CASE WHEN d_best + d_worst = 0 THEN 0.0 ELSE d_worst / (d_best + d_worst) END AS relative_closeness FROM d)
SELECT farmer, first_grn_date, farmer_service_period_in_months, avg_time_to_grn, total_actual_quantity, avg_quantity_variance, abs_avg_count_variance_indent_grn, avg_shrimp_count_at_grading, avg_count_variance_grn_grading, indent_count, avg_grading_yield, relative_closeness,
       rank() OVER (ORDER BY round(relative_closeness, 12) DESC)
         + (COUNT(*) OVER (PARTITION BY round(relative_closeness, 12)) - 1) / 2.0 AS rank
FROM c
