-- Stored type and null count of each contract column present in the call table.
WITH long AS (SELECT u.* FROM contacts, LATERAL (VALUES ('age', typeof("age"), "age" IS NULL), ('job', typeof("job"), "job" IS NULL), ('marital', typeof("marital"), "marital" IS NULL), ('education', typeof("education"), "education" IS NULL), ('default', typeof("default"), "default" IS NULL), ('balance', typeof("balance"), "balance" IS NULL), ('housing', typeof("housing"), "housing" IS NULL), ('loan', typeof("loan"), "loan" IS NULL), ('contact', typeof("contact"), "contact" IS NULL), ('day', typeof("day"), "day" IS NULL), ('month', typeof("month"), "month" IS NULL), ('duration', typeof("duration"), "duration" IS NULL), ('campaign', typeof("campaign"), "campaign" IS NULL), ('pdays', typeof("pdays"), "pdays" IS NULL), ('previous', typeof("previous"), "previous" IS NULL), ('poutcome', typeof("poutcome"), "poutcome" IS NULL), ('y', typeof("y"), "y" IS NULL)) u(column_name, t, is_null)),
g AS (SELECT column_name, any_value(t) AS t, count(*) FILTER (WHERE is_null)::BIGINT AS null_count FROM long GROUP BY ALL),
j AS (
  SELECT cc.column_name, cc.dtype AS declared,
         CASE t WHEN 'TINYINT' THEN 'tinyint' WHEN 'SMALLINT' THEN 'smallint' WHEN 'INTEGER' THEN 'int'
                WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(t) END AS actual,
         null_count
  FROM contract_columns cc JOIN g USING (column_name)),
k AS (
  SELECT *, CASE WHEN declared = 'integer' THEN actual IN ('tinyint', 'smallint', 'int', 'bigint')
                 WHEN declared = 'string' THEN actual = 'string' ELSE false END AS type_ok
  FROM j)
SELECT column_name, declared, actual, type_ok, null_count,
       CASE WHEN type_ok AND null_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM k
