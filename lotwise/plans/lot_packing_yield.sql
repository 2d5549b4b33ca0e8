-- Packing yield of every (unit, SKU) a lot fed through soaking (DuckDB dialect).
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
    SELECT pk.unit_id, pk.product_sku, mc.mc_qty, pc.pouch_qty,
           COALESCE(NULLIF(ltrim(pk.customer_po), ''), 'DUMMY') AS po,
           CAST(round(mc.mc_qty * (CASE WHEN packing_style IS NULL THEN NULL
                ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(substr(packing_style, 1, 2), '^[0-9]+', 0), '') AS INTEGER), 0)
           END) * CAST(pk.net_weight AS DECIMAL(22, 6)), 0) AS DOUBLE) AS packed
    FROM pp_packing pk
    JOIN mc USING (session_id, unit_id)
    JOIN pc USING (session_id, unit_id)
), pack AS (
    SELECT unit_id, product_sku, SUM(packed) AS pak_wt, SUM(mc_qty) AS mc_qty, SUM(pouch_qty) AS pouch_qty,
           string_agg(DISTINCT po, ',' ORDER BY po) AS pack_sale_order
    FROM ps GROUP BY unit_id, product_sku
), triples AS (
    SELECT DISTINCT l.lot_number, s.unit_id, s.sku
    FROM pp_soaking_lot l JOIN pp_soaking s ON s.session_id = l.session_id
), py AS (
SELECT soak.unit_id, soak.soak_sale_order, pack.pack_sale_order, soak.brand, soak.sku,
       soak.soak_weight, pack.pak_wt,
       round(100 * pack.pak_wt / NULLIF(soak.soak_weight, 0), 1) AS pack_yield
       , pack.mc_qty, pack.pouch_qty, pack.unit_id AS pack_unit
FROM soak LEFT JOIN pack ON soak.unit_id = pack.unit_id AND soak.sku = pack.product_sku
)
SELECT t.lot_number, py.unit_id, py.sku, py.soak_sale_order, py.pack_sale_order, py.brand, py.soak_weight,
       py.pak_wt, py.pack_yield, py.mc_qty, py.pouch_qty
FROM triples t JOIN py ON py.unit_id = t.unit_id AND py.sku = t.sku
WHERE py.pack_unit IS NOT NULL
