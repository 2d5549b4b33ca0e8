-- Per month, bounds fitted on all earlier values and how many of the month's values they flag (DuckDB dialect).
WITH long AS (
  FROM (SELECT 'grn_items' AS dataset, date_trunc('month', created_at)::DATE AS month, COLUMNS(['quantity', 'count', 'received_boxes', 'soft_percentage', 'boxes',
          'antibiotic_test', 'fungus_percentage'])::DOUBLE FROM grn_items)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_grading' AS dataset, date_trunc('month', created_at)::DATE AS month, crate_weight::DOUBLE AS crate_weight FROM pp_grading)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_grading_readings' AS dataset, date_trunc('month', created_at)::DATE AS month, COLUMNS(['count', 'weight', 'crates'])::DOUBLE FROM pp_grading_readings)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_soaking_lot' AS dataset, date_trunc('month', created_at)::DATE AS month, "count"::DOUBLE AS "count" FROM pp_soaking_lot)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_soaking' AS dataset, date_trunc('month', created_at)::DATE AS month, COLUMNS(['soak_time', 'crate_weight', 'soakin_count'])::DOUBLE,
          (epoch_us(closed_at) - epoch_us(soak_started_at)) / 60000000.0 AS actual_soaking_time_in_minutes FROM pp_soaking)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_soaking_readings' AS dataset, date_trunc('month', created_at)::DATE AS month, COLUMNS(['weight', 'crates'])::DOUBLE FROM pp_soaking_readings)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_packing' AS dataset, date_trunc('month', created_at)::DATE AS month, COLUMNS(['net_weight', 'min_weight', 'no_of_pouches', 'pouch_weight',
          'min_glaze', 'max_glaze'])::DOUBLE FROM pp_packing)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
  UNION ALL FROM (SELECT 'pp_packing_master_readings' AS dataset, date_trunc('month', created_at)::DATE AS month, COLUMNS(['weight', 'weight_limit'])::DOUBLE
          FROM pp_packing_master_readings)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, month))))
),
scored AS (SELECT dataset, feature, month, list(value) AS held, count(*) AS scored_values FROM long GROUP BY ALL),
earlier AS (
  SELECT long.dataset, long.feature, scored.month, value FROM long JOIN scored
  ON long.dataset = scored.dataset AND long.feature = scored.feature AND long.month < scored.month),
centre AS (
  SELECT dataset, feature, month, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3,
         avg(value) AS mean, stddev_samp(value) AS sd, count(*) AS fitted_values FROM earlier GROUP BY ALL),
fitted AS (
  SELECT dataset, feature, month, any_value(COLUMNS(['q1', 'med', 'q3', 'mean', 'sd', 'fitted_values'])),
         quantile_cont(abs(value - med), 0.5) AS mad
  FROM earlier JOIN centre USING (dataset, feature, month) GROUP BY dataset, feature, month),
bounds AS (
  SELECT dataset, feature, month, fitted_values, 'iqr' AS strategy, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM fitted
  UNION ALL
  SELECT dataset, feature, month, fitted_values, 'mad', med - 3.5 * mad, med + 3.5 * mad FROM fitted WHERE feature <> 'crates'
  UNION ALL
  SELECT dataset, feature, month, fitted_values, 'z_score', mean - 3 * sd, mean + 3 * sd FROM fitted WHERE feature = 'crates')
SELECT dataset, feature, strategy, month, greatest(low, 0) AS lower_bound, high AS upper_bound, fitted_values, scored_values,
       len(list_filter(held, lambda v: v < greatest(low, 0) OR v > high)) AS flagged_values, flagged_values / scored_values AS flagged_share
FROM scored JOIN bounds USING (dataset, feature, month)
