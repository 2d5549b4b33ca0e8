-- Every pp_grading_readings row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT * FROM pp_grading_readings),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("count" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("count" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("count" AS DOUBLE), 0.75) AS q3, AVG(CAST("count" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("count" AS DOUBLE)) AS sd FROM fit WHERE "count" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."count" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."count" IS NOT NULL),
s1 AS (SELECT quantile_cont(CAST("weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("weight" AS DOUBLE)) AS sd FROM fit WHERE "weight" IS NOT NULL),
m1 AS (SELECT quantile_cont(abs(CAST(fit."weight" AS DOUBLE) - s1.med), 0.5) AS mad FROM fit, s1 WHERE fit."weight" IS NOT NULL),
s2 AS (SELECT quantile_cont(CAST("crates" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("crates" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("crates" AS DOUBLE), 0.75) AS q3, AVG(CAST("crates" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("crates" AS DOUBLE)) AS sd FROM fit WHERE "crates" IS NOT NULL),
m2 AS (SELECT quantile_cont(abs(CAST(fit."crates" AS DOUBLE) - s2.med), 0.5) AS mad FROM fit, s2 WHERE fit."crates" IS NOT NULL)
SELECT src."session_id",
       src."sequence_number",
       src."count",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS count_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS count_iqr_upper_bound,
       COALESCE(CAST(src."count" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."count" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS count_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS count_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS count_mad_upper_bound,
       COALESCE(CAST(src."count" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."count" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS count_mad_anomaly,
       src."weight",
       CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END AS weight_iqr_lower_bound,
       s1.q3 + 1.5 * (s1.q3 - s1.q1) AS weight_iqr_upper_bound,
       COALESCE(CAST(src."weight" AS DOUBLE) < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR CAST(src."weight" AS DOUBLE) > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AS weight_iqr_anomaly,
       CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END AS weight_mad_lower_bound,
       s1.med + 3.5 * m1.mad AS weight_mad_upper_bound,
       COALESCE(CAST(src."weight" AS DOUBLE) < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR CAST(src."weight" AS DOUBLE) > (s1.med + 3.5 * m1.mad), false) AS weight_mad_anomaly,
       src."crates",
       CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END AS crates_iqr_lower_bound,
       s2.q3 + 1.5 * (s2.q3 - s2.q1) AS crates_iqr_upper_bound,
       COALESCE(CAST(src."crates" AS DOUBLE) < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR CAST(src."crates" AS DOUBLE) > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AS crates_iqr_anomaly,
       CASE WHEN (s2.mean - 3.0 * s2.sd) IS NULL OR (s2.mean - 3.0 * s2.sd) < 0 THEN 0.0 ELSE (s2.mean - 3.0 * s2.sd) END AS crates_z_score_lower_bound,
       s2.mean + 3.0 * s2.sd AS crates_z_score_upper_bound,
       COALESCE(CAST(src."crates" AS DOUBLE) < (CASE WHEN (s2.mean - 3.0 * s2.sd) IS NULL OR (s2.mean - 3.0 * s2.sd) < 0 THEN 0.0 ELSE (s2.mean - 3.0 * s2.sd) END) OR CAST(src."crates" AS DOUBLE) > (s2.mean + 3.0 * s2.sd), false) AS crates_z_score_anomaly
FROM src, s0, m0, s1, m1, s2, m2
