-- Every pp_grading row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT * FROM pp_grading),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("crate_weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("crate_weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("crate_weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("crate_weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("crate_weight" AS DOUBLE)) AS sd FROM fit WHERE "crate_weight" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."crate_weight" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."crate_weight" IS NOT NULL)
SELECT src."session_id",
       src."crate_weight",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS crate_weight_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS crate_weight_iqr_upper_bound,
       COALESCE(CAST(src."crate_weight" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."crate_weight" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS crate_weight_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS crate_weight_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS crate_weight_mad_upper_bound,
       COALESCE(CAST(src."crate_weight" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."crate_weight" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS crate_weight_mad_anomaly
FROM src, s0, m0
