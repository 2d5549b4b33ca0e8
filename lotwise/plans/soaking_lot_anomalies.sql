-- Every pp_soaking_lot row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT * FROM pp_soaking_lot),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("count" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("count" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("count" AS DOUBLE), 0.75) AS q3, AVG(CAST("count" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("count" AS DOUBLE)) AS sd FROM fit WHERE "count" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."count" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."count" IS NOT NULL)
SELECT src."session_id",
       src."lot_number",
       src."count",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS count_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS count_iqr_upper_bound,
       COALESCE(CAST(src."count" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."count" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS count_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS count_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS count_mad_upper_bound,
       COALESCE(CAST(src."count" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."count" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS count_mad_anomaly
FROM src, s0, m0
