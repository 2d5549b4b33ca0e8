-- Soaking facts per lot and size, for sizes the lot was graded into (DuckDB dialect).
WITH pairs AS (
    SELECT DISTINCT g.lot_name AS lot_number, r.count
    FROM pp_grading g JOIN pp_grading_readings r ON r.session_id = g.session_id
), per AS (
    SELECT session_id, SUM(CAST(weight AS DECIMAL(22, 6))) AS w, SUM(crates) AS c
    FROM pp_soaking_readings GROUP BY session_id
), x AS (
    SELECT l.lot_number, l.count, p.session_id, p.soak_time, p.soak_started_at, p.closed_at,
           p.tub_number, p.additives, p.sale_order, p.sku, p.process_type, p.status, p.crate_weight,
           per.w, per.c
    FROM pp_soaking_lot l
    JOIN pp_soaking p ON p.session_id = l.session_id
    JOIN per ON per.session_id = l.session_id
    WHERE EXISTS (SELECT 1 FROM pairs WHERE pairs.lot_number = l.lot_number AND pairs.count = l.count)
)
SELECT lot_number, count AS Number_of_shrimps_in_a_pound_before_soaking,
       first(soak_time ORDER BY session_id) AS Threshold_Time_in_minutes_for_soaking_shrimps,
       CAST(trunc((epoch_us(first(closed_at ORDER BY session_id)) - epoch_us(first(soak_started_at ORDER BY session_id))) / 60000000.0) AS BIGINT)
         AS Time_in_minutes_for_soaking_shrimps,
       first(tub_number ORDER BY session_id) AS Tub_in_which_the_lot_was_soaked,
       first(additives ORDER BY session_id) AS Ingridients_of_Solution,
       first(sale_order ORDER BY session_id) AS Purchase_order_of_customer,
       first(sku ORDER BY session_id) AS Stock_Keeping_Unit,
       first(process_type ORDER BY session_id) AS process_type,
       first(status ORDER BY session_id) AS Progress_of_Soaking,
       CAST(ceil(SUM(w) - SUM(c) * MAX(CAST(crate_weight AS DECIMAL(22, 6)))) AS BIGINT) AS soaking_weight
FROM x GROUP BY lot_number, count
