-- Data quality of baseline (pre-2024) and current calls side by side, per contract column.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
s AS (SELECT *, CASE WHEN contact_ts < TIMESTAMP '2024-01-01' THEN 'baseline' ELSE 'current' END AS side FROM cur),
long AS (SELECT x.side, u.* FROM s x, LATERAL (VALUES ('age', x."age"::DOUBLE, NULL::VARCHAR), ('job', NULL::DOUBLE, x."job"), ('marital', NULL::DOUBLE, x."marital"), ('education', NULL::DOUBLE, x."education"), ('default', NULL::DOUBLE, x."default"), ('balance', x."balance"::DOUBLE, NULL::VARCHAR), ('housing', NULL::DOUBLE, x."housing"), ('loan', NULL::DOUBLE, x."loan"), ('contact', NULL::DOUBLE, x."contact"), ('day', x."day"::DOUBLE, NULL::VARCHAR), ('month', NULL::DOUBLE, x."month"), ('duration', x."duration"::DOUBLE, NULL::VARCHAR), ('campaign', x."campaign"::DOUBLE, NULL::VARCHAR), ('pdays', x."pdays"::DOUBLE, NULL::VARCHAR), ('previous', x."previous"::DOUBLE, NULL::VARCHAR), ('poutcome', NULL::DOUBLE, x."poutcome"), ('y', NULL::DOUBLE, x."y")) u(column_name, num, str)),
counts AS (SELECT side, column_name, num, str, count(*) AS cnt FROM long GROUP BY ALL),
top AS (
  SELECT side, column_name, coalesce(CAST(num::BIGINT AS VARCHAR), str) AS most_common FROM (
    SELECT *, row_number() OVER (PARTITION BY side, column_name ORDER BY cnt DESC, num ASC, str ASC) AS rk
    FROM counts WHERE num IS NOT NULL OR str IS NOT NULL) WHERE rk = 1),
g AS (
  SELECT side, column_name, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE num IS NULL AND str IS NULL)::BIGINT AS missing,
         (count(DISTINCT num) + count(DISTINCT str))::BIGINT AS "distinct",
         avg(num) AS mean, stddev_samp(num) AS std, min(num) AS min, max(num) AS max
  FROM long GROUP BY ALL)
SELECT g.side, g.column_name, rows, missing, "distinct", most_common, mean, std, min, max,
       "distinct" = 1 AS constant, missing = rows AS empty
FROM g LEFT JOIN top USING (side, column_name)
