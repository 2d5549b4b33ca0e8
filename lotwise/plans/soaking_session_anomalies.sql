-- Every pp_soaking row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT *, (epoch_us(closed_at) - epoch_us(soak_started_at)) / 60000000.0 AS actual_soaking_time_in_minutes FROM pp_soaking),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("soak_time" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("soak_time" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("soak_time" AS DOUBLE), 0.75) AS q3, AVG(CAST("soak_time" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("soak_time" AS DOUBLE)) AS sd FROM fit WHERE "soak_time" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."soak_time" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."soak_time" IS NOT NULL),
s1 AS (SELECT quantile_cont(CAST("crate_weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("crate_weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("crate_weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("crate_weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("crate_weight" AS DOUBLE)) AS sd FROM fit WHERE "crate_weight" IS NOT NULL),
m1 AS (SELECT quantile_cont(abs(CAST(fit."crate_weight" AS DOUBLE) - s1.med), 0.5) AS mad FROM fit, s1 WHERE fit."crate_weight" IS NOT NULL),
s2 AS (SELECT quantile_cont(CAST("soakin_count" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("soakin_count" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("soakin_count" AS DOUBLE), 0.75) AS q3, AVG(CAST("soakin_count" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("soakin_count" AS DOUBLE)) AS sd FROM fit WHERE "soakin_count" IS NOT NULL),
m2 AS (SELECT quantile_cont(abs(CAST(fit."soakin_count" AS DOUBLE) - s2.med), 0.5) AS mad FROM fit, s2 WHERE fit."soakin_count" IS NOT NULL),
s3 AS (SELECT quantile_cont(CAST("actual_soaking_time_in_minutes" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("actual_soaking_time_in_minutes" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("actual_soaking_time_in_minutes" AS DOUBLE), 0.75) AS q3, AVG(CAST("actual_soaking_time_in_minutes" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("actual_soaking_time_in_minutes" AS DOUBLE)) AS sd FROM fit WHERE "actual_soaking_time_in_minutes" IS NOT NULL),
m3 AS (SELECT quantile_cont(abs(CAST(fit."actual_soaking_time_in_minutes" AS DOUBLE) - s3.med), 0.5) AS mad FROM fit, s3 WHERE fit."actual_soaking_time_in_minutes" IS NOT NULL)
SELECT src."session_id",
       src."soak_time",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS soak_time_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS soak_time_iqr_upper_bound,
       COALESCE(CAST(src."soak_time" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."soak_time" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS soak_time_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS soak_time_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS soak_time_mad_upper_bound,
       COALESCE(CAST(src."soak_time" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."soak_time" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS soak_time_mad_anomaly,
       src."crate_weight",
       CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END AS crate_weight_iqr_lower_bound,
       s1.q3 + 1.5 * (s1.q3 - s1.q1) AS crate_weight_iqr_upper_bound,
       COALESCE(CAST(src."crate_weight" AS DOUBLE) < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR CAST(src."crate_weight" AS DOUBLE) > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AS crate_weight_iqr_anomaly,
       CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END AS crate_weight_mad_lower_bound,
       s1.med + 3.5 * m1.mad AS crate_weight_mad_upper_bound,
       COALESCE(CAST(src."crate_weight" AS DOUBLE) < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR CAST(src."crate_weight" AS DOUBLE) > (s1.med + 3.5 * m1.mad), false) AS crate_weight_mad_anomaly,
       src."soakin_count",
       CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END AS soakin_count_iqr_lower_bound,
       s2.q3 + 1.5 * (s2.q3 - s2.q1) AS soakin_count_iqr_upper_bound,
       COALESCE(CAST(src."soakin_count" AS DOUBLE) < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR CAST(src."soakin_count" AS DOUBLE) > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AS soakin_count_iqr_anomaly,
       CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END AS soakin_count_mad_lower_bound,
       s2.med + 3.5 * m2.mad AS soakin_count_mad_upper_bound,
       COALESCE(CAST(src."soakin_count" AS DOUBLE) < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR CAST(src."soakin_count" AS DOUBLE) > (s2.med + 3.5 * m2.mad), false) AS soakin_count_mad_anomaly,
       src."actual_soaking_time_in_minutes",
       CASE WHEN (s3.q1 - 1.5 * (s3.q3 - s3.q1)) IS NULL OR (s3.q1 - 1.5 * (s3.q3 - s3.q1)) < 0 THEN 0.0 ELSE (s3.q1 - 1.5 * (s3.q3 - s3.q1)) END AS actual_soaking_time_in_minutes_iqr_lower_bound,
       s3.q3 + 1.5 * (s3.q3 - s3.q1) AS actual_soaking_time_in_minutes_iqr_upper_bound,
       COALESCE(CAST(src."actual_soaking_time_in_minutes" AS DOUBLE) < (CASE WHEN (s3.q1 - 1.5 * (s3.q3 - s3.q1)) IS NULL OR (s3.q1 - 1.5 * (s3.q3 - s3.q1)) < 0 THEN 0.0 ELSE (s3.q1 - 1.5 * (s3.q3 - s3.q1)) END) OR CAST(src."actual_soaking_time_in_minutes" AS DOUBLE) > (s3.q3 + 1.5 * (s3.q3 - s3.q1)), false) AS actual_soaking_time_in_minutes_iqr_anomaly,
       CASE WHEN (s3.med - 3.5 * m3.mad) IS NULL OR (s3.med - 3.5 * m3.mad) < 0 THEN 0.0 ELSE (s3.med - 3.5 * m3.mad) END AS actual_soaking_time_in_minutes_mad_lower_bound,
       s3.med + 3.5 * m3.mad AS actual_soaking_time_in_minutes_mad_upper_bound,
       COALESCE(CAST(src."actual_soaking_time_in_minutes" AS DOUBLE) < (CASE WHEN (s3.med - 3.5 * m3.mad) IS NULL OR (s3.med - 3.5 * m3.mad) < 0 THEN 0.0 ELSE (s3.med - 3.5 * m3.mad) END) OR CAST(src."actual_soaking_time_in_minutes" AS DOUBLE) > (s3.med + 3.5 * m3.mad), false) AS actual_soaking_time_in_minutes_mad_anomaly
FROM src, s0, m0, s1, m1, s2, m2, s3, m3
