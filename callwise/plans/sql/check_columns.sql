-- Contract columns missing from the call table fail; extra columns warn.
WITH t AS (SELECT column_name FROM (DESCRIBE contacts)),
c AS (SELECT column_name, required FROM contract_columns),
u AS (
  SELECT coalesce(c.column_name, t.column_name) AS column_name,
         CASE WHEN c.column_name IS NULL THEN 'extra'
              WHEN t.column_name IS NULL AND c.required THEN 'missing'
              WHEN t.column_name IS NULL THEN 'optional_missing' ELSE 'present' END AS role
  FROM c FULL OUTER JOIN t ON c.column_name = t.column_name)
SELECT column_name, role,
       CASE role WHEN 'missing' THEN 'FAIL' WHEN 'extra' THEN 'WARNING' ELSE 'PASS' END AS status
FROM u
