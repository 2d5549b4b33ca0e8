-- Every grn_items row scored per strategy against bounds fitted on rows created after 2025-06-01 (DuckDB dialect).
WITH src AS (SELECT * FROM grn_items),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("quantity" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("quantity" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("quantity" AS DOUBLE), 0.75) AS q3, AVG(CAST("quantity" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("quantity" AS DOUBLE)) AS sd FROM fit WHERE "quantity" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."quantity" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."quantity" IS NOT NULL),
s1 AS (SELECT quantile_cont(CAST("count" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("count" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("count" AS DOUBLE), 0.75) AS q3, AVG(CAST("count" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("count" AS DOUBLE)) AS sd FROM fit WHERE "count" IS NOT NULL),
m1 AS (SELECT quantile_cont(abs(CAST(fit."count" AS DOUBLE) - s1.med), 0.5) AS mad FROM fit, s1 WHERE fit."count" IS NOT NULL),
s2 AS (SELECT quantile_cont(CAST("received_boxes" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("received_boxes" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("received_boxes" AS DOUBLE), 0.75) AS q3, AVG(CAST("received_boxes" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("received_boxes" AS DOUBLE)) AS sd FROM fit WHERE "received_boxes" IS NOT NULL),
m2 AS (SELECT quantile_cont(abs(CAST(fit."received_boxes" AS DOUBLE) - s2.med), 0.5) AS mad FROM fit, s2 WHERE fit."received_boxes" IS NOT NULL),
s3 AS (SELECT quantile_cont(CAST("soft_percentage" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("soft_percentage" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("soft_percentage" AS DOUBLE), 0.75) AS q3, AVG(CAST("soft_percentage" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("soft_percentage" AS DOUBLE)) AS sd FROM fit WHERE "soft_percentage" IS NOT NULL),
m3 AS (SELECT quantile_cont(abs(CAST(fit."soft_percentage" AS DOUBLE) - s3.med), 0.5) AS mad FROM fit, s3 WHERE fit."soft_percentage" IS NOT NULL),
s4 AS (SELECT quantile_cont(CAST("boxes" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("boxes" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("boxes" AS DOUBLE), 0.75) AS q3, AVG(CAST("boxes" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("boxes" AS DOUBLE)) AS sd FROM fit WHERE "boxes" IS NOT NULL),
m4 AS (SELECT quantile_cont(abs(CAST(fit."boxes" AS DOUBLE) - s4.med), 0.5) AS mad FROM fit, s4 WHERE fit."boxes" IS NOT NULL),
s5 AS (SELECT quantile_cont(CAST("antibiotic_test" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("antibiotic_test" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("antibiotic_test" AS DOUBLE), 0.75) AS q3, AVG(CAST("antibiotic_test" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("antibiotic_test" AS DOUBLE)) AS sd FROM fit WHERE "antibiotic_test" IS NOT NULL),
m5 AS (SELECT quantile_cont(abs(CAST(fit."antibiotic_test" AS DOUBLE) - s5.med), 0.5) AS mad FROM fit, s5 WHERE fit."antibiotic_test" IS NOT NULL),
s6 AS (SELECT quantile_cont(CAST("fungus_percentage" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("fungus_percentage" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("fungus_percentage" AS DOUBLE), 0.75) AS q3, AVG(CAST("fungus_percentage" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("fungus_percentage" AS DOUBLE)) AS sd FROM fit WHERE "fungus_percentage" IS NOT NULL),
m6 AS (SELECT quantile_cont(abs(CAST(fit."fungus_percentage" AS DOUBLE) - s6.med), 0.5) AS mad FROM fit, s6 WHERE fit."fungus_percentage" IS NOT NULL)
SELECT src."grn_item_id",
       src."quantity",
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS quantity_iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS quantity_iqr_upper_bound,
       COALESCE(CAST(src."quantity" AS DOUBLE) < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR CAST(src."quantity" AS DOUBLE) > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS quantity_iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS quantity_mad_lower_bound,
       s0.med + 3.5 * m0.mad AS quantity_mad_upper_bound,
       COALESCE(CAST(src."quantity" AS DOUBLE) < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR CAST(src."quantity" AS DOUBLE) > (s0.med + 3.5 * m0.mad), false) AS quantity_mad_anomaly,
       src."count",
       CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END AS count_iqr_lower_bound,
       s1.q3 + 1.5 * (s1.q3 - s1.q1) AS count_iqr_upper_bound,
       COALESCE(CAST(src."count" AS DOUBLE) < (CASE WHEN (s1.q1 - 1.5 * (s1.q3 - s1.q1)) IS NULL OR (s1.q1 - 1.5 * (s1.q3 - s1.q1)) < 0 THEN 0.0 ELSE (s1.q1 - 1.5 * (s1.q3 - s1.q1)) END) OR CAST(src."count" AS DOUBLE) > (s1.q3 + 1.5 * (s1.q3 - s1.q1)), false) AS count_iqr_anomaly,
       CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END AS count_mad_lower_bound,
       s1.med + 3.5 * m1.mad AS count_mad_upper_bound,
       COALESCE(CAST(src."count" AS DOUBLE) < (CASE WHEN (s1.med - 3.5 * m1.mad) IS NULL OR (s1.med - 3.5 * m1.mad) < 0 THEN 0.0 ELSE (s1.med - 3.5 * m1.mad) END) OR CAST(src."count" AS DOUBLE) > (s1.med + 3.5 * m1.mad), false) AS count_mad_anomaly,
       src."received_boxes",
       CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END AS received_boxes_iqr_lower_bound,
       s2.q3 + 1.5 * (s2.q3 - s2.q1) AS received_boxes_iqr_upper_bound,
       COALESCE(CAST(src."received_boxes" AS DOUBLE) < (CASE WHEN (s2.q1 - 1.5 * (s2.q3 - s2.q1)) IS NULL OR (s2.q1 - 1.5 * (s2.q3 - s2.q1)) < 0 THEN 0.0 ELSE (s2.q1 - 1.5 * (s2.q3 - s2.q1)) END) OR CAST(src."received_boxes" AS DOUBLE) > (s2.q3 + 1.5 * (s2.q3 - s2.q1)), false) AS received_boxes_iqr_anomaly,
       CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END AS received_boxes_mad_lower_bound,
       s2.med + 3.5 * m2.mad AS received_boxes_mad_upper_bound,
       COALESCE(CAST(src."received_boxes" AS DOUBLE) < (CASE WHEN (s2.med - 3.5 * m2.mad) IS NULL OR (s2.med - 3.5 * m2.mad) < 0 THEN 0.0 ELSE (s2.med - 3.5 * m2.mad) END) OR CAST(src."received_boxes" AS DOUBLE) > (s2.med + 3.5 * m2.mad), false) AS received_boxes_mad_anomaly,
       src."soft_percentage",
       CASE WHEN (s3.q1 - 1.5 * (s3.q3 - s3.q1)) IS NULL OR (s3.q1 - 1.5 * (s3.q3 - s3.q1)) < 0 THEN 0.0 ELSE (s3.q1 - 1.5 * (s3.q3 - s3.q1)) END AS soft_percentage_iqr_lower_bound,
       s3.q3 + 1.5 * (s3.q3 - s3.q1) AS soft_percentage_iqr_upper_bound,
       COALESCE(CAST(src."soft_percentage" AS DOUBLE) < (CASE WHEN (s3.q1 - 1.5 * (s3.q3 - s3.q1)) IS NULL OR (s3.q1 - 1.5 * (s3.q3 - s3.q1)) < 0 THEN 0.0 ELSE (s3.q1 - 1.5 * (s3.q3 - s3.q1)) END) OR CAST(src."soft_percentage" AS DOUBLE) > (s3.q3 + 1.5 * (s3.q3 - s3.q1)), false) AS soft_percentage_iqr_anomaly,
       CASE WHEN (s3.med - 3.5 * m3.mad) IS NULL OR (s3.med - 3.5 * m3.mad) < 0 THEN 0.0 ELSE (s3.med - 3.5 * m3.mad) END AS soft_percentage_mad_lower_bound,
       s3.med + 3.5 * m3.mad AS soft_percentage_mad_upper_bound,
       COALESCE(CAST(src."soft_percentage" AS DOUBLE) < (CASE WHEN (s3.med - 3.5 * m3.mad) IS NULL OR (s3.med - 3.5 * m3.mad) < 0 THEN 0.0 ELSE (s3.med - 3.5 * m3.mad) END) OR CAST(src."soft_percentage" AS DOUBLE) > (s3.med + 3.5 * m3.mad), false) AS soft_percentage_mad_anomaly,
       src."boxes",
       CASE WHEN (s4.q1 - 1.5 * (s4.q3 - s4.q1)) IS NULL OR (s4.q1 - 1.5 * (s4.q3 - s4.q1)) < 0 THEN 0.0 ELSE (s4.q1 - 1.5 * (s4.q3 - s4.q1)) END AS boxes_iqr_lower_bound,
       s4.q3 + 1.5 * (s4.q3 - s4.q1) AS boxes_iqr_upper_bound,
       COALESCE(CAST(src."boxes" AS DOUBLE) < (CASE WHEN (s4.q1 - 1.5 * (s4.q3 - s4.q1)) IS NULL OR (s4.q1 - 1.5 * (s4.q3 - s4.q1)) < 0 THEN 0.0 ELSE (s4.q1 - 1.5 * (s4.q3 - s4.q1)) END) OR CAST(src."boxes" AS DOUBLE) > (s4.q3 + 1.5 * (s4.q3 - s4.q1)), false) AS boxes_iqr_anomaly,
       CASE WHEN (s4.med - 3.5 * m4.mad) IS NULL OR (s4.med - 3.5 * m4.mad) < 0 THEN 0.0 ELSE (s4.med - 3.5 * m4.mad) END AS boxes_mad_lower_bound,
       s4.med + 3.5 * m4.mad AS boxes_mad_upper_bound,
       COALESCE(CAST(src."boxes" AS DOUBLE) < (CASE WHEN (s4.med - 3.5 * m4.mad) IS NULL OR (s4.med - 3.5 * m4.mad) < 0 THEN 0.0 ELSE (s4.med - 3.5 * m4.mad) END) OR CAST(src."boxes" AS DOUBLE) > (s4.med + 3.5 * m4.mad), false) AS boxes_mad_anomaly,
       src."antibiotic_test",
       CASE WHEN (s5.q1 - 1.5 * (s5.q3 - s5.q1)) IS NULL OR (s5.q1 - 1.5 * (s5.q3 - s5.q1)) < 0 THEN 0.0 ELSE (s5.q1 - 1.5 * (s5.q3 - s5.q1)) END AS antibiotic_test_iqr_lower_bound,
       s5.q3 + 1.5 * (s5.q3 - s5.q1) AS antibiotic_test_iqr_upper_bound,
       COALESCE(CAST(src."antibiotic_test" AS DOUBLE) < (CASE WHEN (s5.q1 - 1.5 * (s5.q3 - s5.q1)) IS NULL OR (s5.q1 - 1.5 * (s5.q3 - s5.q1)) < 0 THEN 0.0 ELSE (s5.q1 - 1.5 * (s5.q3 - s5.q1)) END) OR CAST(src."antibiotic_test" AS DOUBLE) > (s5.q3 + 1.5 * (s5.q3 - s5.q1)), false) AS antibiotic_test_iqr_anomaly,
       CASE WHEN (s5.med - 3.5 * m5.mad) IS NULL OR (s5.med - 3.5 * m5.mad) < 0 THEN 0.0 ELSE (s5.med - 3.5 * m5.mad) END AS antibiotic_test_mad_lower_bound,
       s5.med + 3.5 * m5.mad AS antibiotic_test_mad_upper_bound,
       COALESCE(CAST(src."antibiotic_test" AS DOUBLE) < (CASE WHEN (s5.med - 3.5 * m5.mad) IS NULL OR (s5.med - 3.5 * m5.mad) < 0 THEN 0.0 ELSE (s5.med - 3.5 * m5.mad) END) OR CAST(src."antibiotic_test" AS DOUBLE) > (s5.med + 3.5 * m5.mad), false) AS antibiotic_test_mad_anomaly,
       src."fungus_percentage",
       CASE WHEN (s6.q1 - 1.5 * (s6.q3 - s6.q1)) IS NULL OR (s6.q1 - 1.5 * (s6.q3 - s6.q1)) < 0 THEN 0.0 ELSE (s6.q1 - 1.5 * (s6.q3 - s6.q1)) END AS fungus_percentage_iqr_lower_bound,
       s6.q3 + 1.5 * (s6.q3 - s6.q1) AS fungus_percentage_iqr_upper_bound,
       COALESCE(CAST(src."fungus_percentage" AS DOUBLE) < (CASE WHEN (s6.q1 - 1.5 * (s6.q3 - s6.q1)) IS NULL OR (s6.q1 - 1.5 * (s6.q3 - s6.q1)) < 0 THEN 0.0 ELSE (s6.q1 - 1.5 * (s6.q3 - s6.q1)) END) OR CAST(src."fungus_percentage" AS DOUBLE) > (s6.q3 + 1.5 * (s6.q3 - s6.q1)), false) AS fungus_percentage_iqr_anomaly,
       CASE WHEN (s6.med - 3.5 * m6.mad) IS NULL OR (s6.med - 3.5 * m6.mad) < 0 THEN 0.0 ELSE (s6.med - 3.5 * m6.mad) END AS fungus_percentage_mad_lower_bound,
       s6.med + 3.5 * m6.mad AS fungus_percentage_mad_upper_bound,
       COALESCE(CAST(src."fungus_percentage" AS DOUBLE) < (CASE WHEN (s6.med - 3.5 * m6.mad) IS NULL OR (s6.med - 3.5 * m6.mad) < 0 THEN 0.0 ELSE (s6.med - 3.5 * m6.mad) END) OR CAST(src."fungus_percentage" AS DOUBLE) > (s6.med + 3.5 * m6.mad), false) AS fungus_percentage_mad_anomaly
FROM src, s0, m0, s1, m1, s2, m2, s3, m3, s4, m4, s5, m5, s6, m6
