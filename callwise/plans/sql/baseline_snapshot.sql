-- Current calls before 2024 stored as the drift baseline.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1)
SELECT * FROM cur WHERE contact_ts < TIMESTAMP '2024-01-01'
