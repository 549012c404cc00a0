-- Per contact_id the load with the greatest loaded_ts, all columns unchanged.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1)
SELECT * FROM cur
