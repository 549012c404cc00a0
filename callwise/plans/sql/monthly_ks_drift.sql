-- KS drift of each integer feature per 2024 month against the pre-2024 baseline.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (
  SELECT contact_ts < TIMESTAMP '2024-01-01' AS is_base, date_trunc('month', contact_ts)::DATE AS month,
         u.column_name, u.x::DOUBLE AS x
  FROM cur, LATERAL (VALUES ('age', age), ('balance', balance), ('day', day), ('duration', duration), ('campaign', campaign), ('pdays', pdays), ('previous', previous)) u(column_name, x) WHERE u.x IS NOT NULL),
base AS (SELECT column_name, x, count(*) AS r FROM long WHERE is_base GROUP BY ALL),
now AS (SELECT month, column_name, x, count(*) AS k FROM long WHERE NOT is_base GROUP BY ALL),
groups AS (SELECT DISTINCT month, column_name FROM now),
both_ AS (
  SELECT month, column_name, x, sum(r) AS r, sum(k) AS k FROM (
    SELECT g.month, b.column_name, b.x, b.r, 0 AS k FROM groups g JOIN base b USING (column_name)
    UNION ALL SELECT month, column_name, x, 0, k FROM now) GROUP BY ALL),
run AS (
  SELECT month, column_name,
         sum(r) OVER w AS rc, sum(k) OVER w AS kc,
         sum(r) OVER (PARTITION BY month, column_name) AS m, sum(k) OVER (PARTITION BY month, column_name) AS n
  FROM both_ WINDOW w AS (PARTITION BY month, column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT month, column_name, max(n)::BIGINT AS n, max(m)::BIGINT AS m, max(abs(rc / m - kc / n)) AS statistic
      FROM run GROUP BY ALL),
l AS (SELECT *, statistic * sqrt(n * m / (n + m)) AS lam FROM d),
p AS (SELECT month, column_name, n, m, statistic, CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
           SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k)
         ), 0), 1) END AS p_value FROM l)
SELECT month, column_name, n, m, statistic, p_value, p_value < 0.05 AS drift FROM p
