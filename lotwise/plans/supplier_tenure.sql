-- First goods receipt per farmer and whole months of service to 2026-07-01 (DuckDB dialect).
SELECT ii.farmer, MIN(g.created_at) AS first_grn_date,
       date_sub('month', MIN(g.created_at), TIMESTAMP '2026-07-01 00:00:00') AS farmer_service_period_in_months
FROM grn g JOIN indent_items ii ON g.indent_no = ii.indent_id
WHERE ii.farmer IS NOT NULL AND g.created_at IS NOT NULL
GROUP BY ii.farmer
