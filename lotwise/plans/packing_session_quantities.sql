-- Cartons, pouches and packed weight per packing session and unit (DuckDB dialect).
WITH mc AS (
    SELECT session_id, unit_id, COUNT(sequence_number) AS mc_qty
    FROM pp_packing_master_readings GROUP BY session_id, unit_id
), pc AS (
    SELECT session_id, unit_id, COUNT(id) AS pouch_qty
    FROM pp_packing_reading GROUP BY session_id, unit_id
), p AS (
    SELECT pk.*, mc.mc_qty, pc.pouch_qty,
           CASE WHEN packing_style IS NULL THEN NULL
                ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(substr(packing_style, 1, 2), '^[0-9]+', 0), '') AS INTEGER), 0)
           END AS pouches_per_carton
    FROM pp_packing pk
    JOIN mc USING (session_id, unit_id)
    JOIN pc USING (session_id, unit_id)
)
SELECT session_id, unit_id, product_sku,
       COALESCE(NULLIF(ltrim(customer_po), ''), 'DUMMY') AS customer_po_clean,
       mc_qty, pouch_qty, pouches_per_carton,
       CAST(round(mc_qty * pouches_per_carton * CAST(net_weight AS DECIMAL(22, 6)), 0) AS DOUBLE) AS packed_kg
FROM p
