-- Live F1 per model version against its registered test F1.
WITH p AS (SELECT DISTINCT * FROM prediction_log),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
lab AS (
  SELECT p.*, CASE WHEN c.y = 'yes' THEN 1 ELSE 0 END AS label,
         CASE WHEN p.prediction = 'yes' THEN 1 ELSE 0 END AS pred, c.job
  FROM p JOIN cur c USING (contact_id)
  WHERE c.y IN ('yes', 'no') AND p.prediction IS NOT NULL),
c AS (
  SELECT model_version,
         count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn
  FROM lab GROUP BY model_version),
j AS (
  SELECT c.model_version, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS current_f1,
         r.test_metrics.f1 AS baseline_f1
  FROM c LEFT JOIN model_registry r ON r.version = c.model_version)
SELECT model_version, current_f1, baseline_f1, baseline_f1 - current_f1 AS "drop",
       CASE WHEN baseline_f1 <> 0 THEN (baseline_f1 - current_f1) * 100 / baseline_f1 END AS drop_pct,
       coalesce(baseline_f1 - current_f1 > 0.05, false) AS degraded
FROM j
