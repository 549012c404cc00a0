-- Fifty equal-width bins per integer feature over [min, max] (last bin closed), with zero bins.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (SELECT u.column_name, u.x::DOUBLE AS x FROM cur, LATERAL (VALUES ('age', "age"), ('balance', "balance"), ('day', "day"), ('duration', "duration"), ('campaign', "campaign"), ('pdays', "pdays"), ('previous', "previous")) u(column_name, x) WHERE u.x IS NOT NULL),
r AS (SELECT column_name, min(x) AS mn, max(x) AS mx FROM long GROUP BY column_name),
g AS (
  SELECT column_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 50 AS w
  FROM r),
edges AS (SELECT column_name, lo + i * w AS edge FROM g, range(1, 50) t(i)),
vals AS (SELECT column_name, x, count(*) AS n FROM long GROUP BY ALL),
binned AS (
  SELECT v.column_name, v.x, v.n, least(50, 1 + count(e.edge)) AS bin
  FROM vals v LEFT JOIN edges e ON e.column_name = v.column_name AND e.edge <= v.x
  GROUP BY ALL),
cnt AS (SELECT column_name, bin, sum(n) AS n FROM binned GROUP BY ALL),
grid AS (SELECT column_name, lo, w, i AS bin FROM g, range(1, 51) t(i))
SELECT column_name, bin::INT AS bin, lo + (bin - 1) * w AS lower,
       CASE WHEN bin = 50 THEN lo + 50 * w ELSE lo + bin * w END AS upper, coalesce(n, 0)::BIGINT AS count
FROM grid LEFT JOIN cnt USING (column_name, bin)
