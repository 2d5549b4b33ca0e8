-- Distinct weight readings with their copies and why unusable ones are rejected (DuckDB dialect).
WITH found AS (
  SELECT 'grading' AS stage, *, count(*) AS copies, session_id IN (SELECT session_id FROM pp_grading) AS known
  FROM pp_grading_readings GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'soaking' AS stage, *, count(*) AS copies, session_id IN (SELECT session_id FROM pp_soaking) AS known
  FROM pp_soaking_readings GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'packing' AS stage, *, count(*) AS copies, session_id IN (SELECT session_id FROM pp_packing) AS known
  FROM pp_packing_master_readings GROUP BY ALL)
SELECT stage, session_id, sequence_number, weight, created_at, copies,
       CASE WHEN known IS NOT TRUE THEN 'no session' WHEN weight IS NULL OR isnan(weight) THEN 'no weight'
            WHEN weight < 0 THEN 'negative weight' END AS reject_reason
FROM found
