-- Count and share of each stored target value among current calls.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
c AS (SELECT y, count(*)::BIGINT AS count FROM cur WHERE y IS NOT NULL GROUP BY y)
SELECT y, count, count * 100.0 / sum(count) OVER () AS pct,
       max(count) OVER () * 1.0 / min(count) OVER () AS ratio,
       max(count) OVER () * 1.0 / min(count) OVER () > 1.5 AS imbalanced
FROM c
