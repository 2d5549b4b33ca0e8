-- Every pp_packing row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT * FROM pp_packing),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("net_weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("net_weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("net_weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("net_weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("net_weight" AS DOUBLE)) AS sd FROM fit WHERE "net_weight" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."net_weight" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."net_weight" IS NOT NULL),
s1 AS (SELECT quantile_cont(CAST("min_weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("min_weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("min_weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("min_weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("min_weight" AS DOUBLE)) AS sd FROM fit WHERE "min_weight" IS NOT NULL),
m1 AS (SELECT quantile_cont(abs(CAST(fit."min_weight" AS DOUBLE) - s1.med), 0.5) AS mad FROM fit, s1 WHERE fit."min_weight" IS NOT NULL),
s2 AS (SELECT quantile_cont(CAST("no_of_pouches" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("no_of_pouches" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("no_of_pouches" AS DOUBLE), 0.75) AS q3, AVG(CAST("no_of_pouches" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("no_of_pouches" AS DOUBLE)) AS sd FROM fit WHERE "no_of_pouches" IS NOT NULL),
m2 AS (SELECT quantile_cont(abs(CAST(fit."no_of_pouches" AS DOUBLE) - s2.med), 0.5) AS mad FROM fit, s2 WHERE fit."no_of_pouches" IS NOT NULL),
s3 AS (SELECT quantile_cont(CAST("pouch_weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("pouch_weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("pouch_weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("pouch_weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("pouch_weight" AS DOUBLE)) AS sd FROM fit WHERE "pouch_weight" IS NOT NULL),
m3 AS (SELECT quantile_cont(abs(CAST(fit."pouch_weight" AS DOUBLE) - s3.med), 0.5) AS mad FROM fit, s3 WHERE fit."pouch_weight" IS NOT NULL),
s4 AS (SELECT quantile_cont(CAST("min_glaze" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("min_glaze" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("min_glaze" AS DOUBLE), 0.75) AS q3, AVG(CAST("min_glaze" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("min_glaze" AS DOUBLE)) AS sd FROM fit WHERE "min_glaze" IS NOT NULL),
m4 AS (SELECT quantile_cont(abs(CAST(fit."min_glaze" AS DOUBLE) - s4.med), 0.5) AS mad FROM fit, s4 WHERE fit."min_glaze" IS NOT NULL),
s5 AS (SELECT quantile_cont(CAST("max_glaze" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("max_glaze" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("max_glaze" AS DOUBLE), 0.75) AS q3, AVG(CAST("max_glaze" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("max_glaze" AS DOUBLE)) AS sd FROM fit WHERE "max_glaze" IS NOT NULL),
m5 AS (SELECT quantile_cont(abs(CAST(fit."max_glaze" AS DOUBLE) - s5.med), 0.5) AS mad FROM fit, s5 WHERE fit."max_glaze" IS NOT NULL)
SELECT src."session_id",
       src."unit_id",
       src."net_weight",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS net_weight_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS net_weight_iqr_upper_bound,
       COALESCE(CAST(src."net_weight" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."net_weight" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS net_weight_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS net_weight_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS net_weight_mad_upper_bound,
       COALESCE(CAST(src."net_weight" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."net_weight" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS net_weight_mad_anomaly,
       src."min_weight",
       CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END AS min_weight_iqr_lower_bound,
       s1.q3 + 1.5 * (s1.q3 - s1.q1) AS min_weight_iqr_upper_bound,
       COALESCE(CAST(src."min_weight" AS DOUBLE) < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR CAST(src."min_weight" AS DOUBLE) > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AS min_weight_iqr_anomaly,
       CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END AS min_weight_mad_lower_bound,
       s1.med + 3.5 * m1.mad AS min_weight_mad_upper_bound,
       COALESCE(CAST(src."min_weight" AS DOUBLE) < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR CAST(src."min_weight" AS DOUBLE) > (s1.med + 3.5 * m1.mad), false) AS min_weight_mad_anomaly,
       src."no_of_pouches",
       CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END AS no_of_pouches_iqr_lower_bound,
       s2.q3 + 1.5 * (s2.q3 - s2.q1) AS no_of_pouches_iqr_upper_bound,
       COALESCE(CAST(src."no_of_pouches" AS DOUBLE) < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR CAST(src."no_of_pouches" AS DOUBLE) > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AS no_of_pouches_iqr_anomaly,
       CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END AS no_of_pouches_mad_lower_bound,
       s2.med + 3.5 * m2.mad AS no_of_pouches_mad_upper_bound,
       COALESCE(CAST(src."no_of_pouches" AS DOUBLE) < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR CAST(src."no_of_pouches" AS DOUBLE) > (s2.med + 3.5 * m2.mad), false) AS no_of_pouches_mad_anomaly,
       src."pouch_weight",
       CASE WHEN (s3.q1 - 1.5 * (s3.q3 - s3.q1)) IS NULL OR (s3.q1 - 1.5 * (s3.q3 - s3.q1)) < 0 THEN 0.0 ELSE (s3.q1 - 1.5 * (s3.q3 - s3.q1)) END AS pouch_weight_iqr_lower_bound,
       s3.q3 + 1.5 * (s3.q3 - s3.q1) AS pouch_weight_iqr_upper_bound,
       COALESCE(CAST(src."pouch_weight" AS DOUBLE) < (CASE WHEN (s3.q1 - 1.5 * (s3.q3 - s3.q1)) IS NULL OR (s3.q1 - 1.5 * (s3.q3 - s3.q1)) < 0 THEN 0.0 ELSE (s3.q1 - 1.5 * (s3.q3 - s3.q1)) END) OR CAST(src."pouch_weight" AS DOUBLE) > (s3.q3 + 1.5 * (s3.q3 - s3.q1)), false) AS pouch_weight_iqr_anomaly,
       CASE WHEN (s3.med - 3.5 * m3.mad) IS NULL OR (s3.med - 3.5 * m3.mad) < 0 THEN 0.0 ELSE (s3.med - 3.5 * m3.mad) END AS pouch_weight_mad_lower_bound,
       s3.med + 3.5 * m3.mad AS pouch_weight_mad_upper_bound,
       COALESCE(CAST(src."pouch_weight" AS DOUBLE) < (CASE WHEN (s3.med - 3.5 * m3.mad) IS NULL OR (s3.med - 3.5 * m3.mad) < 0 THEN 0.0 ELSE (s3.med - 3.5 * m3.mad) END) OR CAST(src."pouch_weight" AS DOUBLE) > (s3.med + 3.5 * m3.mad), false) AS pouch_weight_mad_anomaly,
       src."min_glaze",
       CASE WHEN (s4.q1 - 1.5 * (s4.q3 - s4.q1)) IS NULL OR (s4.q1 - 1.5 * (s4.q3 - s4.q1)) < 0 THEN 0.0 ELSE (s4.q1 - 1.5 * (s4.q3 - s4.q1)) END AS min_glaze_iqr_lower_bound,
       s4.q3 + 1.5 * (s4.q3 - s4.q1) AS min_glaze_iqr_upper_bound,
       COALESCE(CAST(src."min_glaze" AS DOUBLE) < (CASE WHEN (s4.q1 - 1.5 * (s4.q3 - s4.q1)) IS NULL OR (s4.q1 - 1.5 * (s4.q3 - s4.q1)) < 0 THEN 0.0 ELSE (s4.q1 - 1.5 * (s4.q3 - s4.q1)) END) OR CAST(src."min_glaze" AS DOUBLE) > (s4.q3 + 1.5 * (s4.q3 - s4.q1)), false) AS min_glaze_iqr_anomaly,
       CASE WHEN (s4.med - 3.5 * m4.mad) IS NULL OR (s4.med - 3.5 * m4.mad) < 0 THEN 0.0 ELSE (s4.med - 3.5 * m4.mad) END AS min_glaze_mad_lower_bound,
       s4.med + 3.5 * m4.mad AS min_glaze_mad_upper_bound,
       COALESCE(CAST(src."min_glaze" AS DOUBLE) < (CASE WHEN (s4.med - 3.5 * m4.mad) IS NULL OR (s4.med - 3.5 * m4.mad) < 0 THEN 0.0 ELSE (s4.med - 3.5 * m4.mad) END) OR CAST(src."min_glaze" AS DOUBLE) > (s4.med + 3.5 * m4.mad), false) AS min_glaze_mad_anomaly,
       src."max_glaze",
       CASE WHEN (s5.q1 - 1.5 * (s5.q3 - s5.q1)) IS NULL OR (s5.q1 - 1.5 * (s5.q3 - s5.q1)) < 0 THEN 0.0 ELSE (s5.q1 - 1.5 * (s5.q3 - s5.q1)) END AS max_glaze_iqr_lower_bound,
       s5.q3 + 1.5 * (s5.q3 - s5.q1) AS max_glaze_iqr_upper_bound,
       COALESCE(CAST(src."max_glaze" AS DOUBLE) < (CASE WHEN (s5.q1 - 1.5 * (s5.q3 - s5.q1)) IS NULL OR (s5.q1 - 1.5 * (s5.q3 - s5.q1)) < 0 THEN 0.0 ELSE (s5.q1 - 1.5 * (s5.q3 - s5.q1)) END) OR CAST(src."max_glaze" AS DOUBLE) > (s5.q3 + 1.5 * (s5.q3 - s5.q1)), false) AS max_glaze_iqr_anomaly,
       CASE WHEN (s5.med - 3.5 * m5.mad) IS NULL OR (s5.med - 3.5 * m5.mad) < 0 THEN 0.0 ELSE (s5.med - 3.5 * m5.mad) END AS max_glaze_mad_lower_bound,
       s5.med + 3.5 * m5.mad AS max_glaze_mad_upper_bound,
       COALESCE(CAST(src."max_glaze" AS DOUBLE) < (CASE WHEN (s5.med - 3.5 * m5.mad) IS NULL OR (s5.med - 3.5 * m5.mad) < 0 THEN 0.0 ELSE (s5.med - 3.5 * m5.mad) END) OR CAST(src."max_glaze" AS DOUBLE) > (s5.med + 3.5 * m5.mad), false) AS max_glaze_mad_anomaly
FROM src, s0, m0, s1, m1, s2, m2, s3, m3, s4, m4, s5, m5
