-- Rows scored, present and flagged per table, feature and strategy (DuckDB dialect).
WITH long AS (
  FROM (SELECT 'grn_items' AS dataset, created_at, COLUMNS(['quantity', 'count', 'received_boxes', 'soft_percentage', 'boxes',
          'antibiotic_test', 'fungus_percentage'])::DOUBLE FROM grn_items)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_grading' AS dataset, created_at, crate_weight::DOUBLE AS crate_weight FROM pp_grading)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_grading_readings' AS dataset, created_at, COLUMNS(['count', 'weight', 'crates'])::DOUBLE FROM pp_grading_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_soaking_lot' AS dataset, created_at, "count"::DOUBLE AS "count" FROM pp_soaking_lot)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_soaking' AS dataset, created_at, COLUMNS(['soak_time', 'crate_weight', 'soakin_count'])::DOUBLE,
          (epoch_us(closed_at) - epoch_us(soak_started_at)) / 60000000.0 AS actual_soaking_time_in_minutes FROM pp_soaking)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_soaking_readings' AS dataset, created_at, COLUMNS(['weight', 'crates'])::DOUBLE FROM pp_soaking_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_packing' AS dataset, created_at, COLUMNS(['net_weight', 'min_weight', 'no_of_pouches', 'pouch_weight',
          'min_glaze', 'max_glaze'])::DOUBLE FROM pp_packing)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
  UNION ALL FROM (SELECT 'pp_packing_master_readings' AS dataset, created_at, COLUMNS(['weight', 'weight_limit'])::DOUBLE
          FROM pp_packing_master_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, created_at))))
),
recent AS (SELECT * FROM long WHERE created_at > TIMESTAMP '2025-06-01 00:00:00' AND value IS NOT NULL),
centre AS (
  SELECT dataset, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3,
         avg(value) AS mean, stddev_samp(value) AS sd FROM recent GROUP BY ALL),
spread AS (
  SELECT dataset, feature, quantile_cont(abs(value - med), 0.5) AS mad FROM recent JOIN centre USING (dataset, feature) GROUP BY ALL),
bounds AS (
  SELECT dataset, feature, 'iqr' AS strategy, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM centre
  UNION ALL
  SELECT dataset, feature, 'mad', med - 3.5 * mad, med + 3.5 * mad FROM centre JOIN spread USING (dataset, feature) WHERE feature <> 'crates'
  UNION ALL
  SELECT dataset, feature, 'z_score', mean - 3 * sd, mean + 3 * sd FROM centre WHERE feature = 'crates')
SELECT dataset, feature, strategy, count(*) AS scored_rows, count(value) AS present_rows,
       count(*) FILTER (value < greatest(low, 0) OR value > high) AS flagged_rows,
       count(*) FILTER (value < greatest(low, 0) OR value > high) / nullif(count(value), 0) AS flagged_share
FROM long JOIN bounds USING (dataset, feature) GROUP BY ALL
