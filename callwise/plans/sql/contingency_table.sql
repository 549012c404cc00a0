-- Counts of each categorical value by target class, zero cells included.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (
  SELECT u.column_name, u.value, y
  FROM cur, LATERAL (VALUES ('job', job), ('marital', marital), ('education', education), ('default', "default"),
                            ('housing', housing), ('loan', loan), ('contact', contact), ('month', month),
                            ('poutcome', poutcome)) u(column_name, value)
  WHERE y IN ('yes', 'no') AND u.value IS NOT NULL),
cells AS (SELECT DISTINCT column_name, value, c.y FROM long, (VALUES ('no'), ('yes')) c(y)),
n AS (SELECT column_name, value, y, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, value, y, coalesce(n, 0)::BIGINT AS count
FROM cells LEFT JOIN n USING (column_name, value, y)
