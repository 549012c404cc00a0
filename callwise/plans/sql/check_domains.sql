-- Values outside each string column's allowed set, compared exactly; null is invalid.
WITH long AS (SELECT u.column_name, u.v FROM contacts, LATERAL (VALUES ('job', "job"), ('marital', "marital"), ('education', "education"), ('default', "default"), ('housing', "housing"), ('loan', "loan"), ('contact', "contact"), ('month', "month"), ('poutcome', "poutcome"), ('y', y)) u(column_name, v)),
a AS (SELECT column_name, allowed_values FROM contract_columns WHERE allowed_values IS NOT NULL),
j AS (SELECT column_name, v, v IS NULL OR NOT list_contains(allowed_values, v) AS bad FROM long JOIN a USING (column_name)),
g AS (
  SELECT column_name,
         coalesce(list_sort(list(DISTINCT v) FILTER (WHERE bad AND v IS NOT NULL)), []::VARCHAR[]) AS invalid_values,
         (count(DISTINCT v) FILTER (WHERE bad AND v IS NOT NULL)
          + CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS invalid_distinct,
         count(*) FILTER (WHERE bad)::BIGINT AS invalid_rows
  FROM j GROUP BY column_name)
SELECT *, CASE WHEN invalid_distinct > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM g
