-- Pearson correlation of every ordered pair of a table's features (DuckDB dialect).
WITH long AS (
  FROM (SELECT 'grn_items' AS table_name, row_number() OVER () AS row, COLUMNS(['quantity', 'count', 'received_boxes', 'soft_percentage', 'boxes', 'antibiotic_test', 'fungus_percentage'])::DOUBLE FROM grn_items)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, row))))
  UNION ALL FROM (SELECT 'pp_grading_readings' AS table_name, row_number() OVER () AS row, COLUMNS(['count', 'weight', 'crates'])::DOUBLE FROM pp_grading_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, row))))
  UNION ALL FROM (SELECT 'pp_soaking' AS table_name, row_number() OVER () AS row, COLUMNS(['soak_time', 'crate_weight', 'soakin_count'])::DOUBLE FROM pp_soaking)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, row))))
  UNION ALL FROM (SELECT 'pp_soaking_readings' AS table_name, row_number() OVER () AS row, COLUMNS(['weight', 'crates'])::DOUBLE FROM pp_soaking_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, row))))
  UNION ALL FROM (SELECT 'pp_packing' AS table_name, row_number() OVER () AS row, COLUMNS(['net_weight', 'min_weight', 'no_of_pouches', 'pouch_weight', 'min_glaze', 'max_glaze'])::DOUBLE FROM pp_packing)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, row))))
  UNION ALL FROM (SELECT 'pp_packing_master_readings' AS table_name, row_number() OVER () AS row, COLUMNS(['weight', 'weight_limit'])::DOUBLE FROM pp_packing_master_readings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (table_name, row))))
)
SELECT a.table_name, a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN stddev_samp(a.value) FILTER (b.value IS NOT NULL) * stddev_samp(b.value) FILTER (a.value IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(a.value, b.value) / (stddev_samp(a.value) FILTER (b.value IS NOT NULL)
                                                                           * stddev_samp(b.value) FILTER (a.value IS NOT NULL)))) END AS corr,
       count(a.value + b.value) AS pairs
FROM long a JOIN long b USING (table_name, row) GROUP BY ALL
