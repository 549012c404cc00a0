-- Nulls per column of the current call table and in total.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (
  SELECT u.column_name, u.is_null
  FROM cur, LATERAL (VALUES
    ('contact_id', contact_id IS NULL), ('client_id', client_id IS NULL), ('contact_ts', contact_ts IS NULL),
    ('loaded_ts', loaded_ts IS NULL), ('age', age IS NULL), ('job', job IS NULL), ('marital', marital IS NULL),
    ('education', education IS NULL), ('default', "default" IS NULL), ('balance', balance IS NULL),
    ('housing', housing IS NULL), ('loan', loan IS NULL), ('contact', contact IS NULL), ('day', day IS NULL),
    ('month', month IS NULL), ('duration', duration IS NULL), ('campaign', campaign IS NULL),
    ('pdays', pdays IS NULL), ('previous', previous IS NULL), ('poutcome', poutcome IS NULL), ('y', y IS NULL)
  ) u(column_name, is_null)),
per AS (SELECT column_name, count(*) FILTER (WHERE is_null)::BIGINT AS null_count FROM long GROUP BY column_name),
n AS (SELECT count(*) AS rows FROM cur)
SELECT column_name, null_count, null_count * 100.0 / rows AS null_pct FROM per, n
UNION ALL
SELECT '*total*', sum(null_count)::BIGINT, sum(null_count) * 100.0 / (max(rows) * 21) FROM per, n
