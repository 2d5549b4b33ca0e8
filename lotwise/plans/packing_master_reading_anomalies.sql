-- Every pp_packing_master_readings row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT * FROM pp_packing_master_readings),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("weight" AS DOUBLE)) AS sd FROM fit WHERE "weight" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."weight" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."weight" IS NOT NULL),
s1 AS (SELECT quantile_cont(CAST("weight_limit" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("weight_limit" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("weight_limit" AS DOUBLE), 0.75) AS q3, AVG(CAST("weight_limit" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("weight_limit" AS DOUBLE)) AS sd FROM fit WHERE "weight_limit" IS NOT NULL),
m1 AS (SELECT quantile_cont(abs(CAST(fit."weight_limit" AS DOUBLE) - s1.med), 0.5) AS mad FROM fit, s1 WHERE fit."weight_limit" IS NOT NULL)
SELECT src."session_id",
       src."unit_id",
       src."sequence_number",
       src."weight",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS weight_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS weight_iqr_upper_bound,
       COALESCE(CAST(src."weight" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."weight" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS weight_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS weight_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS weight_mad_upper_bound,
       COALESCE(CAST(src."weight" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."weight" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS weight_mad_anomaly,
       src."weight_limit",
       CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END AS weight_limit_iqr_lower_bound,
       s1.q3 + 1.5 * (s1.q3 - s1.q1) AS weight_limit_iqr_upper_bound,
       COALESCE(CAST(src."weight_limit" AS DOUBLE) < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR CAST(src."weight_limit" AS DOUBLE) > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AS weight_limit_iqr_anomaly,
       CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END AS weight_limit_mad_lower_bound,
       s1.med + 3.5 * m1.mad AS weight_limit_mad_upper_bound,
       COALESCE(CAST(src."weight_limit" AS DOUBLE) < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR CAST(src."weight_limit" AS DOUBLE) > (s1.med + 3.5 * m1.mad), false) AS weight_limit_mad_anomaly
FROM src, s0, m0, s1, m1
