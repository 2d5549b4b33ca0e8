-- Count, mean, sample sd, min, quartiles and max of every numeric column (DuckDB dialect).
WITH long AS (
  FROM (SELECT 'grn' AS table_name, COLUMNS(['grn_id', 'indent_no'])::DOUBLE FROM grn)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'grn_items' AS table_name, COLUMNS(['grn_item_id', 'grn_id', 'indent_id', 'indent_item_id', 'quantity', 'count', 'price', 'boxes', 'received_boxes', 'soft_percentage', 'fungus_percentage', 'antibiotic_test', 'loose_shell'])::DOUBLE FROM grn_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'indent' AS table_name, COLUMNS(['indent_id'])::DOUBLE FROM indent)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'indent_items' AS table_name, COLUMNS(['indent_item_id', 'indent_id', 'farmer', 'expected_count', 'expected_qty', 'expected_price'])::DOUBLE FROM indent_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_grading' AS table_name, COLUMNS(['session_id', 'lot_id', 'crate_weight'])::DOUBLE FROM pp_grading)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_grading_readings' AS table_name, COLUMNS(['session_id', 'bin_number', 'sequence_number', 'count', 'weight', 'crates', 'epoch'])::DOUBLE FROM pp_grading_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_packing' AS table_name, COLUMNS(['session_id', 'net_weight', 'min_weight', 'no_of_pouches', 'pouch_weight', 'min_glaze', 'max_glaze'])::DOUBLE FROM pp_packing)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_packing_master_readings' AS table_name, COLUMNS(['session_id', 'sequence_number', 'weight', 'weight_limit'])::DOUBLE FROM pp_packing_master_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_packing_reading' AS table_name, COLUMNS(['id', 'session_id'])::DOUBLE FROM pp_packing_reading)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_soaking' AS table_name, COLUMNS(['session_id', 'tub_number', 'soak_time', 'crate_weight', 'soakin_count'])::DOUBLE FROM pp_soaking)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_soaking_lot' AS table_name, COLUMNS(['session_id', 'grading_lot_id', 'count'])::DOUBLE FROM pp_soaking_lot)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_soaking_readings' AS table_name, COLUMNS(['session_id', 'tub_number', 'sequence_number', 'weight', 'crates', 'epoch'])::DOUBLE FROM pp_soaking_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY ALL
