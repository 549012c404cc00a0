-- Moments, quartiles and extremes of each integer feature of the current calls.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (SELECT u.column_name, u.x FROM cur, LATERAL (VALUES ('age', age), ('balance', balance), ('day', day), ('duration', duration), ('campaign', campaign), ('pdays', pdays), ('previous', previous)) u(column_name, x) WHERE u.x IS NOT NULL),
s AS (
  SELECT column_name, count(*)::BIGINT AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
         stddev_samp(x) AS std, min(x)::INT AS min, max(x)::INT AS max, skewness(x) AS sk, kurtosis(x) AS ku,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75
  FROM long GROUP BY column_name)
SELECT column_name, n, mean, median, CASE WHEN min = max THEN 0 ELSE std END AS std, min, max,
       CASE WHEN min = max THEN 0 ELSE sk END AS skewness, CASE WHEN min = max THEN 0 ELSE ku END AS kurtosis,
       q25, q75
FROM s
