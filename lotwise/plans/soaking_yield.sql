-- Grading-to-soaking yield for sessions created from 2026-05-01 (DuckDB dialect).
WITH gd AS (
    SELECT g.lot_name, g.session_id, r.sale_order, r.count AS grading_count,
           CAST(ceil(SUM(CAST(r.weight AS DECIMAL(22, 6)))) AS DOUBLE)
             - MAX(g.crate_weight) * SUM(r.crates) AS grading_weight
    FROM pp_grading_readings r JOIN pp_grading g ON r.session_id = g.session_id
    WHERE g.created_at >= TIMESTAMP '2026-05-01 00:00:00' AND r.sale_order IS NOT NULL
    GROUP BY g.lot_name, g.session_id, r.sale_order, r.count
), hl AS (
    SELECT gi.grn_id, p.lot_name, gi.quantity AS grn_quantity, p.crate_weight,
           CAST(SUM(CAST(v.weight AS DECIMAL(22, 6))) - CAST(p.crate_weight AS DECIMAL(22, 6)) * COUNT(v.crates) AS DOUBLE)
             AS grading_net_weight
    FROM grn_items gi
    LEFT JOIN pp_grading p ON gi.plant_lot_number = p.lot_name
    LEFT JOIN pp_grading_readings v ON p.session_id = v.session_id
    WHERE p.lot_name IS NOT NULL
    GROUP BY gi.grn_id, p.lot_name, gi.quantity, p.crate_weight
), sd AS (
    SELECT sl.lot_number, sl.count AS soaking_cnt,
           string_agg(DISTINCT ps.sale_order, ', ' ORDER BY ps.sale_order) AS soaking_sale_orders,
           CAST(ceil(SUM(CAST(p.weight AS DECIMAL(22, 6)))
                - SUM(p.crates) * MAX(CAST(ps.crate_weight AS DECIMAL(22, 6)))) AS BIGINT) AS soaking_weight
    FROM pp_soaking_readings p
    JOIN pp_soaking_lot sl ON p.session_id = sl.session_id
    JOIN pp_soaking ps ON p.session_id = ps.session_id
    WHERE ps.created_at >= TIMESTAMP '2026-05-01 00:00:00'
    GROUP BY sl.lot_number, sl.count
)
SELECT gd.lot_name, gd.sale_order AS grading_sale_order, sd.soaking_sale_orders,
       hl.grading_net_weight / NULLIF(hl.grn_quantity, 0) * 100 AS grading_yield,
       hl.grading_net_weight, hl.grn_quantity, gd.grading_count, gd.grading_weight,
       sd.soaking_cnt, sd.soaking_weight,
       sd.soaking_weight / NULLIF(gd.grading_weight, 0) * 100 AS soaking_yield
FROM gd
LEFT JOIN hl ON gd.lot_name = hl.lot_name
LEFT JOIN sd ON gd.lot_name = sd.lot_number AND gd.grading_count = sd.soaking_cnt
