-- age / (balance + 1) per current call; null on a zero denominator.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1)
SELECT contact_id, CASE WHEN balance::BIGINT + 1 <> 0 THEN age::DOUBLE / (balance::BIGINT + 1) END AS age_balance_ratio
FROM cur
