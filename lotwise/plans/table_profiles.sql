-- Profile of each table's features: moments, quartiles, MAD and bounds, to 4 places (DuckDB dialect).
WITH long AS (
  FROM (SELECT 'grn_items' AS table_name, 18 AS column_count, COLUMNS(['quantity', 'count', 'received_boxes', 'soft_percentage', 'boxes', 'antibiotic_test', 'fungus_percentage'])::DOUBLE FROM grn_items)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'indent_items' AS table_name, 7 AS column_count, COLUMNS(['expected_count', 'expected_qty', 'expected_price'])::DOUBLE FROM indent_items)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_grading' AS table_name, 9 AS column_count, COLUMNS(['crate_weight'])::DOUBLE FROM pp_grading)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_grading_readings' AS table_name, 13 AS column_count, COLUMNS(['count', 'weight', 'crates'])::DOUBLE FROM pp_grading_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_soaking_lot' AS table_name, 5 AS column_count, COLUMNS(['count'])::DOUBLE FROM pp_soaking_lot)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_soaking' AS table_name, 16 AS column_count, COLUMNS(['soak_time', 'crate_weight', 'soakin_count'])::DOUBLE FROM pp_soaking)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_soaking_readings' AS table_name, 10 AS column_count, COLUMNS(['weight', 'crates'])::DOUBLE FROM pp_soaking_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_packing' AS table_name, 12 AS column_count, COLUMNS(['net_weight', 'min_weight', 'no_of_pouches', 'pouch_weight', 'min_glaze', 'max_glaze'])::DOUBLE FROM pp_packing)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
  UNION ALL FROM (SELECT 'pp_packing_master_readings' AS table_name, 6 AS column_count, COLUMNS(['weight', 'weight_limit'])::DOUBLE FROM pp_packing_master_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, column_count))))
),
centre AS (
  SELECT table_name, feature, column_count, count(*) AS row_count, count(value) AS n, avg(value) AS mean_raw, stddev_samp(value) AS std_raw,
         min(value) AS min_raw, max(value) AS max_raw, quantile_cont(value, 0.25) AS q1_raw, quantile_cont(value, 0.5) AS median_raw,
         quantile_cont(value, 0.75) AS q3_raw
  FROM long GROUP BY ALL HAVING n > 0),
spread AS (
  SELECT table_name, feature, quantile_cont(abs(value - median_raw), 0.5) AS mad_raw, avg(power(value - mean_raw, 2)) AS m2,
         avg(power(value - mean_raw, 3)) AS m3, avg(power(value - mean_raw, 4)) AS m4
  FROM long JOIN centre USING (table_name, feature) GROUP BY ALL)
SELECT table_name, feature, row_count, column_count, n AS count,
  round(mean_raw, 4) AS mean, round(std_raw, 4) AS std, round(median_raw, 4) AS median,
  round(min_raw, 4) AS min, round(max_raw, 4) AS max, round(q1_raw, 4) AS q1, round(q3_raw, 4) AS q3,
  round(q3_raw - q1_raw, 4) AS iqr, round(mad_raw, 4) AS mad,
  round(m3 / power(m2, 1.5), 4) AS skewness, round(m4 / power(m2, 2) - 3, 4) AS kurtosis,
  round(greatest(q1_raw - 1.5 * (q3_raw - q1_raw), 0), 4) AS iqr_lower, round(q3_raw + 1.5 * (q3_raw - q1_raw), 4) AS iqr_upper,
  round(mean_raw - 3 * std_raw, 4) AS z_lower, round(mean_raw + 3 * std_raw, 4) AS z_upper,
  round(median_raw - 3.5 * mad_raw, 4) AS mad_lower, round(median_raw + 3.5 * mad_raw, 4) AS mad_upper
FROM centre JOIN spread USING (table_name, feature)
