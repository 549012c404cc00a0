-- Rows below and above each integer column's contract bounds, all rows counted.
WITH long AS (SELECT u.column_name, u.x FROM contacts, LATERAL (VALUES ('age', "age"), ('balance', "balance"), ('day', "day"), ('duration', "duration"), ('campaign', "campaign"), ('pdays', "pdays"), ('previous', "previous")) u(column_name, x)),
b AS (SELECT column_name, min_value, max_value FROM contract_columns WHERE min_value IS NOT NULL OR max_value IS NOT NULL)
SELECT b.column_name, b.min_value, b.max_value,
       count(*) FILTER (WHERE x < min_value)::BIGINT AS below_count,
       count(*) FILTER (WHERE x > max_value)::BIGINT AS above_count,
       CASE WHEN count(*) FILTER (WHERE x < min_value OR x > max_value) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM b JOIN long USING (column_name)
GROUP BY ALL
