-- Quartiles and whiskers (most extreme values inside the fences) per integer feature.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (SELECT u.column_name, u.x FROM cur, LATERAL (VALUES ('age', age), ('balance', balance), ('day', day), ('duration', duration), ('campaign', campaign), ('pdays', pdays), ('previous', previous)) u(column_name, x) WHERE u.x IS NOT NULL),
q AS (
  SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM long GROUP BY column_name)
SELECT q.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))::INT AS whisker_low,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))::INT AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outside
FROM q JOIN long USING (column_name)
GROUP BY ALL
