-- Missing integer features of the current calls filled with the column mean.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1)
SELECT contact_id,
       coalesce(age, avg(age) OVER ())::DOUBLE AS age, coalesce(balance, avg(balance) OVER ())::DOUBLE AS balance,
       coalesce(day, avg(day) OVER ())::DOUBLE AS day, coalesce(duration, avg(duration) OVER ())::DOUBLE AS duration,
       coalesce(campaign, avg(campaign) OVER ())::DOUBLE AS campaign, coalesce(pdays, avg(pdays) OVER ())::DOUBLE AS pdays,
       coalesce(previous, avg(previous) OVER ())::DOUBLE AS previous
FROM cur
