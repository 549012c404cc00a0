-- Mean served probability against the observed share of yes, per model version and probability decile.
WITH p AS (SELECT DISTINCT * FROM prediction_log),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
lab AS (
  SELECT p.model_version, p.probability, CASE WHEN c.y = 'yes' THEN 1 ELSE 0 END AS label
  FROM p JOIN cur c USING (contact_id)
  WHERE c.y IN ('yes', 'no') AND p.probability IS NOT NULL),
b AS (SELECT *, least(floor(probability * 10), 9)::INT AS bin FROM lab)
SELECT model_version, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, count(*)::BIGINT AS rows,
       avg(probability) AS mean_probability, avg(label) AS observed_rate, avg(label) - avg(probability) AS gap
FROM b GROUP BY model_version, bin
