-- Distinct cartons, their weight and those under their limit, per unit and hour (DuckDB dialect).
SELECT unit_id, date_trunc('hour', created_at) AS hour, count(*) AS cartons, sum(weight) AS weight,
       count(*) FILTER (weight < weight_limit) AS light_cartons
FROM (SELECT DISTINCT * FROM pp_packing_master_readings) GROUP BY ALL
