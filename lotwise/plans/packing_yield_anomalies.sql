-- Packing-yield anomaly report for packing dates 2026-01-01..2026-03-31 (DuckDB dialect).
WITH per AS (
    SELECT session_id,
           SUM(CASE WHEN weight IS NOT NULL AND crates IS NOT NULL THEN CAST(weight AS DECIMAL(22, 6)) END) AS w,
           SUM(CASE WHEN weight IS NOT NULL AND crates IS NOT NULL THEN crates END) AS c
    FROM pp_soaking_readings GROUP BY session_id
), soak AS (
    SELECT s.unit_id, s.sku,
           CAST(round(SUM(per.w - CAST(s.crate_weight AS DECIMAL(22, 6)) * per.c), 0) AS DOUBLE) AS soak_weight,
           string_agg(DISTINCT s.sale_order, ',' ORDER BY s.sale_order) AS soak_sale_order,
           string_agg(DISTINCT s.brand, ',' ORDER BY s.brand) AS brand
    FROM pp_soaking_lot l
    LEFT JOIN per ON per.session_id = l.session_id
    LEFT JOIN pp_soaking s ON s.session_id = l.session_id
    GROUP BY s.unit_id, s.sku
), mc AS (
    SELECT session_id, unit_id, COUNT(sequence_number) AS mc_qty
    FROM pp_packing_master_readings GROUP BY session_id, unit_id
), pc AS (
    SELECT session_id, unit_id, COUNT(id) AS pouch_qty
    FROM pp_packing_reading GROUP BY session_id, unit_id
), ps AS (
    SELECT pk.unit_id, pk.product_sku, pk.created_at,
           COALESCE(NULLIF(ltrim(pk.customer_po), ''), 'DUMMY') AS po,
           CAST(round(mc.mc_qty * (CASE WHEN packing_style IS NULL THEN NULL
                ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(substr(packing_style, 1, 2), '^[0-9]+', 0), '') AS INTEGER), 0)
           END) * CAST(pk.net_weight AS DECIMAL(22, 6)), 0) AS DOUBLE) AS packed
    FROM pp_packing pk
    JOIN mc USING (session_id, unit_id)
    JOIN pc USING (session_id, unit_id)
), pack AS (
    SELECT unit_id, product_sku, SUM(packed) AS pak_wt, MIN(created_at) AS first_packed_at,
           string_agg(DISTINCT po, ',' ORDER BY po) AS pack_sale_order
    FROM ps GROUP BY unit_id, product_sku
),
py AS (SELECT soak.unit_id, soak.soak_sale_order, pack.pack_sale_order, soak.brand, soak.sku,
       soak.soak_weight, pack.pak_wt,
       round(100 * pack.pak_wt / NULLIF(soak.soak_weight, 0), 1) AS pack_yield, pack.first_packed_at
FROM soak LEFT JOIN pack ON soak.unit_id = pack.unit_id AND soak.sku = pack.product_sku),
s0 AS (SELECT quantile_cont(soak_weight, 0.25) AS q1, quantile_cont(soak_weight, 0.5) AS med, quantile_cont(soak_weight, 0.75) AS q3 FROM py WHERE soak_weight IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(py.soak_weight - s0.med), 0.5) AS mad FROM py, s0 WHERE py.soak_weight IS NOT NULL),
s1 AS (SELECT quantile_cont(pak_wt, 0.25) AS q1, quantile_cont(pak_wt, 0.5) AS med, quantile_cont(pak_wt, 0.75) AS q3 FROM py WHERE pak_wt IS NOT NULL),
m1 AS (SELECT quantile_cont(abs(py.pak_wt - s1.med), 0.5) AS mad FROM py, s1 WHERE py.pak_wt IS NOT NULL),
s2 AS (SELECT quantile_cont(pack_yield, 0.25) AS q1, quantile_cont(pack_yield, 0.5) AS med, quantile_cont(pack_yield, 0.75) AS q3 FROM py WHERE pack_yield IS NOT NULL),
m2 AS (SELECT quantile_cont(abs(py.pack_yield - s2.med), 0.5) AS mad FROM py, s2 WHERE py.pack_yield IS NOT NULL)
SELECT py.unit_id,
       py.soak_sale_order,
       py.pack_sale_order,
       py.brand,
       py.sku,
       py.soak_weight,
       py.pak_wt,
       py.pack_yield,
       (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) AS soak_weight_iqr_lower_bound,
       (s0.q3 + 1.5 * (s0.q3 - s0.q1)) AS soak_weight_iqr_upper_bound,
       COALESCE(py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS soak_weight_iqr_anomaly,
       (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) AS soak_weight_mad_lower_bound,
       (s0.med + 3.5 * m0.mad) AS soak_weight_mad_upper_bound,
       COALESCE(py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR py.soak_weight > (s0.med + 3.5 * m0.mad), false) AS soak_weight_mad_anomaly,
       (COALESCE(py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AND COALESCE(py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR py.soak_weight > (s0.med + 3.5 * m0.mad), false)) AS soak_weight_final_anomaly,
       CASE WHEN (COALESCE(py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AND COALESCE(py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR py.soak_weight > (s0.med + 3.5 * m0.mad), false)) THEN LEAST((CASE WHEN py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) THEN (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END)) / (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) * 100) END) WHEN py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)) THEN (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.q3 + 1.5 * (s0.q3 - s0.q1))) / (s0.q3 + 1.5 * (s0.q3 - s0.q1)) * 100) END) END), (CASE WHEN py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) THEN (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END)) / (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) * 100) END) WHEN py.soak_weight > (s0.med + 3.5 * m0.mad) THEN (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.med + 3.5 * m0.mad)) / (s0.med + 3.5 * m0.mad) * 100) END) END)) ELSE 0.0 END AS soak_weight_deviation,
       CASE WHEN len(list_sort(list_distinct(list_filter([(CASE WHEN COALESCE(py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) THEN CASE WHEN py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) THEN (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 OR (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END)) / (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END)) / (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' weight' WHEN py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)) THEN (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 OR (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.q3 + 1.5 * (s0.q3 - s0.q1))) / (s0.q3 + 1.5 * (s0.q3 - s0.q1)) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.q3 + 1.5 * (s0.q3 - s0.q1))) / (s0.q3 + 1.5 * (s0.q3 - s0.q1)) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' weight' END END), (CASE WHEN COALESCE(py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR py.soak_weight > (s0.med + 3.5 * m0.mad), false) THEN CASE WHEN py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) THEN (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 OR (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END)) / (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END)) / (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' weight' WHEN py.soak_weight > (s0.med + 3.5 * m0.mad) THEN (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 OR (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.med + 3.5 * m0.mad)) / (s0.med + 3.5 * m0.mad) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.med + 3.5 * m0.mad)) / (s0.med + 3.5 * m0.mad) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' weight' END END)], lambda v: v IS NOT NULL)))) > 0 THEN array_to_string(list_sort(list_distinct(list_filter([(CASE WHEN COALESCE(py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) THEN CASE WHEN py.soak_weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) THEN (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 OR (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END)) / (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END)) / (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' weight' WHEN py.soak_weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)) THEN (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 OR (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.q3 + 1.5 * (s0.q3 - s0.q1))) / (s0.q3 + 1.5 * (s0.q3 - s0.q1)) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s0.q3 + 1.5 * (s0.q3 - s0.q1)) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.q3 + 1.5 * (s0.q3 - s0.q1))) / (s0.q3 + 1.5 * (s0.q3 - s0.q1)) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' weight' END END), (CASE WHEN COALESCE(py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR py.soak_weight > (s0.med + 3.5 * m0.mad), false) THEN CASE WHEN py.soak_weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) THEN (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 OR (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END)) / (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) = 0 THEN NULL ELSE abs((py.soak_weight - (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END)) / (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' weight' WHEN py.soak_weight > (s0.med + 3.5 * m0.mad) THEN (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 OR (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.med + 3.5 * m0.mad)) / (s0.med + 3.5 * m0.mad) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s0.med + 3.5 * m0.mad) = 0 THEN NULL ELSE abs((py.soak_weight - (s0.med + 3.5 * m0.mad)) / (s0.med + 3.5 * m0.mad) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' weight' END END)], lambda v: v IS NOT NULL))), '; ') ELSE 'normal' END AS soak_weight_remarks,
       (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) AS pak_wt_iqr_lower_bound,
       (s1.q3 + 1.5 * (s1.q3 - s1.q1)) AS pak_wt_iqr_upper_bound,
       COALESCE(py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AS pak_wt_iqr_anomaly,
       (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) AS pak_wt_mad_lower_bound,
       (s1.med + 3.5 * m1.mad) AS pak_wt_mad_upper_bound,
       COALESCE(py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR py.pak_wt > (s1.med + 3.5 * m1.mad), false) AS pak_wt_mad_anomaly,
       (COALESCE(py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AND COALESCE(py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR py.pak_wt > (s1.med + 3.5 * m1.mad), false)) AS pak_wt_final_anomaly,
       CASE WHEN (COALESCE(py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AND COALESCE(py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR py.pak_wt > (s1.med + 3.5 * m1.mad), false)) THEN LEAST((CASE WHEN py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) THEN (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END)) / (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) * 100) END) WHEN py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)) THEN (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.q3 + 1.5 * (s1.q3 - s1.q1))) / (s1.q3 + 1.5 * (s1.q3 - s1.q1)) * 100) END) END), (CASE WHEN py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) THEN (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END)) / (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) * 100) END) WHEN py.pak_wt > (s1.med + 3.5 * m1.mad) THEN (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.med + 3.5 * m1.mad)) / (s1.med + 3.5 * m1.mad) * 100) END) END)) ELSE 0.0 END AS pak_wt_deviation,
       CASE WHEN len(list_sort(list_distinct(list_filter([(CASE WHEN COALESCE(py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) THEN CASE WHEN py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) THEN (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 OR (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END)) / (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END)) / (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)) THEN (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 OR (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.q3 + 1.5 * (s1.q3 - s1.q1))) / (s1.q3 + 1.5 * (s1.q3 - s1.q1)) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.q3 + 1.5 * (s1.q3 - s1.q1))) / (s1.q3 + 1.5 * (s1.q3 - s1.q1)) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END), (CASE WHEN COALESCE(py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR py.pak_wt > (s1.med + 3.5 * m1.mad), false) THEN CASE WHEN py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) THEN (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 OR (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END)) / (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END)) / (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pak_wt > (s1.med + 3.5 * m1.mad) THEN (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 OR (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.med + 3.5 * m1.mad)) / (s1.med + 3.5 * m1.mad) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.med + 3.5 * m1.mad)) / (s1.med + 3.5 * m1.mad) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END)], lambda v: v IS NOT NULL)))) > 0 THEN array_to_string(list_sort(list_distinct(list_filter([(CASE WHEN COALESCE(py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) THEN CASE WHEN py.pak_wt < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) THEN (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 OR (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END)) / (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END)) / (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pak_wt > (s1.q3 + 1.5 * (s1.q3 - s1.q1)) THEN (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 OR (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.q3 + 1.5 * (s1.q3 - s1.q1))) / (s1.q3 + 1.5 * (s1.q3 - s1.q1)) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s1.q3 + 1.5 * (s1.q3 - s1.q1)) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.q3 + 1.5 * (s1.q3 - s1.q1))) / (s1.q3 + 1.5 * (s1.q3 - s1.q1)) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END), (CASE WHEN COALESCE(py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR py.pak_wt > (s1.med + 3.5 * m1.mad), false) THEN CASE WHEN py.pak_wt < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) THEN (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 OR (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END)) / (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) = 0 THEN NULL ELSE abs((py.pak_wt - (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END)) / (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pak_wt > (s1.med + 3.5 * m1.mad) THEN (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 OR (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.med + 3.5 * m1.mad)) / (s1.med + 3.5 * m1.mad) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s1.med + 3.5 * m1.mad) = 0 THEN NULL ELSE abs((py.pak_wt - (s1.med + 3.5 * m1.mad)) / (s1.med + 3.5 * m1.mad) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END)], lambda v: v IS NOT NULL))), '; ') ELSE 'normal' END AS pak_wt_remarks,
       (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) AS pack_yield_iqr_lower_bound,
       (s2.q3 + 1.5 * (s2.q3 - s2.q1)) AS pack_yield_iqr_upper_bound,
       COALESCE(py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AS pack_yield_iqr_anomaly,
       (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) AS pack_yield_mad_lower_bound,
       (s2.med + 3.5 * m2.mad) AS pack_yield_mad_upper_bound,
       COALESCE(py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR py.pack_yield > (s2.med + 3.5 * m2.mad), false) AS pack_yield_mad_anomaly,
       (COALESCE(py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AND COALESCE(py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR py.pack_yield > (s2.med + 3.5 * m2.mad), false)) AS pack_yield_final_anomaly,
       CASE WHEN (COALESCE(py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AND COALESCE(py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR py.pack_yield > (s2.med + 3.5 * m2.mad), false)) THEN LEAST((CASE WHEN py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) THEN (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END)) / (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) * 100) END) WHEN py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)) THEN (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.q3 + 1.5 * (s2.q3 - s2.q1))) / (s2.q3 + 1.5 * (s2.q3 - s2.q1)) * 100) END) END), (CASE WHEN py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) THEN (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END)) / (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) * 100) END) WHEN py.pack_yield > (s2.med + 3.5 * m2.mad) THEN (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.med + 3.5 * m2.mad)) / (s2.med + 3.5 * m2.mad) * 100) END) END)) ELSE 0.0 END AS pack_yield_deviation,
       CASE WHEN len(list_sort(list_distinct(list_filter([(CASE WHEN COALESCE(py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) THEN CASE WHEN py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) THEN (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 OR (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END)) / (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END)) / (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)) THEN (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 OR (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.q3 + 1.5 * (s2.q3 - s2.q1))) / (s2.q3 + 1.5 * (s2.q3 - s2.q1)) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.q3 + 1.5 * (s2.q3 - s2.q1))) / (s2.q3 + 1.5 * (s2.q3 - s2.q1)) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END), (CASE WHEN COALESCE(py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR py.pack_yield > (s2.med + 3.5 * m2.mad), false) THEN CASE WHEN py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) THEN (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 OR (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END)) / (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END)) / (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pack_yield > (s2.med + 3.5 * m2.mad) THEN (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 OR (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.med + 3.5 * m2.mad)) / (s2.med + 3.5 * m2.mad) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.med + 3.5 * m2.mad)) / (s2.med + 3.5 * m2.mad) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END)], lambda v: v IS NOT NULL)))) > 0 THEN array_to_string(list_sort(list_distinct(list_filter([(CASE WHEN COALESCE(py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) THEN CASE WHEN py.pack_yield < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) THEN (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 OR (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END)) / (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END)) / (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pack_yield > (s2.q3 + 1.5 * (s2.q3 - s2.q1)) THEN (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 OR (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.q3 + 1.5 * (s2.q3 - s2.q1))) / (s2.q3 + 1.5 * (s2.q3 - s2.q1)) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s2.q3 + 1.5 * (s2.q3 - s2.q1)) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.q3 + 1.5 * (s2.q3 - s2.q1))) / (s2.q3 + 1.5 * (s2.q3 - s2.q1)) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END), (CASE WHEN COALESCE(py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR py.pack_yield > (s2.med + 3.5 * m2.mad), false) THEN CASE WHEN py.pack_yield < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) THEN (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 OR (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END)) / (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) * 100) END) > 80 THEN 'very low' WHEN (CASE WHEN (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) = 0 THEN NULL ELSE abs((py.pack_yield - (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END)) / (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) * 100) END) > 10 THEN 'low' ELSE 'slightly low' END) || ' value' WHEN py.pack_yield > (s2.med + 3.5 * m2.mad) THEN (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 OR (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.med + 3.5 * m2.mad)) / (s2.med + 3.5 * m2.mad) * 100) END) > 80 THEN 'very high' WHEN (CASE WHEN (s2.med + 3.5 * m2.mad) = 0 THEN NULL ELSE abs((py.pack_yield - (s2.med + 3.5 * m2.mad)) / (s2.med + 3.5 * m2.mad) * 100) END) > 10 THEN 'high' ELSE 'slightly high' END) || ' value' END END)], lambda v: v IS NOT NULL))), '; ') ELSE 'normal' END AS pack_yield_remarks
FROM py, s0, m0, s1, m1, s2, m2
WHERE CAST(py.first_packed_at AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
