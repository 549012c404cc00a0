-- Count, share and names of drifted integer features (KS p < 0.05).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (
  SELECT contact_ts < TIMESTAMP '2024-01-01' AS is_base, u.column_name, u.x::DOUBLE AS x
  FROM cur, LATERAL (VALUES ('age', age), ('balance', balance), ('day', day), ('duration', duration), ('campaign', campaign), ('pdays', pdays), ('previous', previous)) u(column_name, x) WHERE u.x IS NOT NULL),
c AS (
  SELECT column_name, x, count(*) FILTER (WHERE is_base) AS r, count(*) FILTER (WHERE NOT is_base) AS k
  FROM long GROUP BY ALL),
run AS (
  SELECT column_name,
         sum(r) OVER (PARTITION BY column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rc,
         sum(k) OVER (PARTITION BY column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kc,
         sum(r) OVER (PARTITION BY column_name) AS n, sum(k) OVER (PARTITION BY column_name) AS m
  FROM c),
d AS (SELECT column_name, max(n) AS n, max(m) AS m, max(abs(rc / n - kc / m)) AS statistic FROM run GROUP BY column_name),
l AS (SELECT *, statistic * sqrt(n * m / (n + m)) AS lam FROM d),
p AS (
  SELECT column_name,
         CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
           SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k)
         ), 0), 1) END AS p_value
  FROM l)
SELECT 7 AS feature_count, count(*) FILTER (WHERE p_value < 0.05)::INT AS drifted_count,
       count(*) FILTER (WHERE p_value < 0.05) * 100.0 / 7 AS drift_pct,
       coalesce(list_sort(list(column_name) FILTER (WHERE p_value < 0.05)), []::VARCHAR[]) AS drifted_columns
FROM p
