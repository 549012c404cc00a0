-- Confusion counts and positive-class metrics of served predictions per model version.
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
         count(*) FILTER (WHERE label = 1 AND pred = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE label = 0 AND pred = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND pred = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 0 AND pred = 0)::BIGINT AS tn
  FROM lab GROUP BY model_version)
SELECT model_version, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
