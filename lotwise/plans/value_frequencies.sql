-- Frequency of each non-null value of the chosen columns, most frequent first (DuckDB dialect).
SELECT * FROM (SELECT 'pp_grading' AS table_name, 'status' AS column_name, CAST("status" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_grading WHERE "status" IS NOT NULL GROUP BY "status")
UNION ALL
SELECT * FROM (SELECT 'pp_grading' AS table_name, 'tenant_id' AS column_name, CAST("tenant_id" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_grading WHERE "tenant_id" IS NOT NULL GROUP BY "tenant_id")
UNION ALL
SELECT * FROM (SELECT 'pp_soaking' AS table_name, 'unit_id' AS column_name, CAST("unit_id" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_soaking WHERE "unit_id" IS NOT NULL GROUP BY "unit_id")
UNION ALL
SELECT * FROM (SELECT 'pp_soaking' AS table_name, 'process_type' AS column_name, CAST("process_type" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_soaking WHERE "process_type" IS NOT NULL GROUP BY "process_type")
UNION ALL
SELECT * FROM (SELECT 'pp_soaking' AS table_name, 'brand' AS column_name, CAST("brand" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_soaking WHERE "brand" IS NOT NULL GROUP BY "brand")
UNION ALL
SELECT * FROM (SELECT 'pp_soaking' AS table_name, 'status' AS column_name, CAST("status" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_soaking WHERE "status" IS NOT NULL GROUP BY "status")
UNION ALL
SELECT * FROM (SELECT 'pp_packing' AS table_name, 'packing_style' AS column_name, CAST("packing_style" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_packing WHERE "packing_style" IS NOT NULL GROUP BY "packing_style")
UNION ALL
SELECT * FROM (SELECT 'pp_packing_reading' AS table_name, 'unit_id' AS column_name, CAST("unit_id" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pp_packing_reading WHERE "unit_id" IS NOT NULL GROUP BY "unit_id")
UNION ALL
SELECT * FROM (SELECT 'indent_items' AS table_name, 'farmer' AS column_name, CAST("farmer" AS VARCHAR) AS value, COUNT(*) AS frequency, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM indent_items WHERE "farmer" IS NOT NULL GROUP BY "farmer")
ORDER BY frequency DESC, value ASC
