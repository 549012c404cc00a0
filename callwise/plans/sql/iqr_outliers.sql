-- Values outside the 1.5 IQR fences per integer feature, share of all current rows.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (SELECT u.column_name, u.x FROM cur, LATERAL (VALUES ('age', age), ('balance', balance), ('day', day), ('duration', duration), ('campaign', campaign), ('pdays', pdays), ('previous', previous)) u(column_name, x)),
q AS (
  SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM long WHERE x IS NOT NULL GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, q1, q3, iqr, lower, upper,
       count(*) FILTER (WHERE x < lower OR x > upper)::BIGINT AS outlier_count,
       count(*) FILTER (WHERE x < lower OR x > upper) * 100.0 / count(*) AS outlier_pct
FROM f JOIN long USING (column_name)
GROUP BY ALL
