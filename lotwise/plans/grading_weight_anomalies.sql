-- Each grading reading's weight against its IQR and MAD bounds (DuckDB dialect).
WITH src AS (SELECT * FROM pp_grading_readings),
fit AS (SELECT * FROM src WHERE created_at > TIMESTAMP '2025-06-01 00:00:00'),
s0 AS (SELECT quantile_cont(CAST("weight" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("weight" AS DOUBLE), 0.5) AS med, quantile_cont(CAST("weight" AS DOUBLE), 0.75) AS q3, AVG(CAST("weight" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("weight" AS DOUBLE)) AS sd FROM fit WHERE "weight" IS NOT NULL),
m0 AS (SELECT quantile_cont(abs(CAST(fit."weight" AS DOUBLE) - s0.med), 0.5) AS mad FROM fit, s0 WHERE fit."weight" IS NOT NULL)
SELECT src.session_id,
       src.sequence_number,
       src.weight,
       CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END AS iqr_lower_bound,
       s0.q3 + 1.5 * (s0.q3 - s0.q1) AS iqr_upper_bound,
       COALESCE(src.weight < (CASE WHEN (s0.q1 - 1.5 * (s0.q3 - s0.q1)) IS NULL OR (s0.q1 - 1.5 * (s0.q3 - s0.q1)) < 0 THEN 0.0 ELSE (s0.q1 - 1.5 * (s0.q3 - s0.q1)) END) OR src.weight > (s0.q3 + 1.5 * (s0.q3 - s0.q1)), false) AS iqr_anomaly,
       CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END AS mad_lower_bound,
       s0.med + 3.5 * m0.mad AS mad_upper_bound,
       COALESCE(src.weight < (CASE WHEN (s0.med - 3.5 * m0.mad) IS NULL OR (s0.med - 3.5 * m0.mad) < 0 THEN 0.0 ELSE (s0.med - 3.5 * m0.mad) END) OR src.weight > (s0.med + 3.5 * m0.mad), false) AS mad_anomaly
FROM src, s0, m0
