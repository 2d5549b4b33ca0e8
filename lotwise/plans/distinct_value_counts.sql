-- Distinct non-null values, non-null values and rows of every column (DuckDB dialect).
-- Text forms are one-to-one with the values of a column.
WITH long AS (
  FROM (SELECT 'grn' AS table_name, COLUMNS(*)::VARCHAR FROM grn)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'grn_items' AS table_name, COLUMNS(*)::VARCHAR FROM grn_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'indent' AS table_name, COLUMNS(*)::VARCHAR FROM indent)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'indent_items' AS table_name, COLUMNS(*)::VARCHAR FROM indent_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_grading' AS table_name, COLUMNS(*)::VARCHAR FROM pp_grading)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_grading_readings' AS table_name, COLUMNS(*)::VARCHAR FROM pp_grading_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_packing' AS table_name, COLUMNS(*)::VARCHAR FROM pp_packing)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_packing_master_readings' AS table_name, COLUMNS(*)::VARCHAR FROM pp_packing_master_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_packing_reading' AS table_name, COLUMNS(*)::VARCHAR FROM pp_packing_reading)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_soaking' AS table_name, COLUMNS(*)::VARCHAR FROM pp_soaking)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_soaking_lot' AS table_name, COLUMNS(*)::VARCHAR FROM pp_soaking_lot)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
  UNION ALL FROM (SELECT 'pp_soaking_readings' AS table_name, COLUMNS(*)::VARCHAR FROM pp_soaking_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, count(DISTINCT value) AS distinct_values, count(value) AS non_null, count(*) AS rows
FROM long GROUP BY ALL
