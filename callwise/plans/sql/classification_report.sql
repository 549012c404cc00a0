-- Per-class precision, recall, F1 and support with accuracy and averages, per model version.
WITH p AS (SELECT DISTINCT * FROM prediction_log),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
lab AS (
  SELECT p.model_version, CASE WHEN c.y = 'yes' THEN 1 ELSE 0 END AS label,
         CASE WHEN p.prediction = 'yes' THEN 1 ELSE 0 END AS pred
  FROM p JOIN cur c USING (contact_id)
  WHERE c.y IN ('yes', 'no') AND p.prediction IS NOT NULL),
k AS (
  SELECT model_version,
         count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn
  FROM lab GROUP BY model_version),
m AS (
  SELECT model_version, tp + fp + fn + tn AS total,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0, tn + fp AS s0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, tp + fn AS s1,
         coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS acc
  FROM k)
SELECT model_version, 'no' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT model_version, 'yes', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT model_version, 'accuracy', acc, acc, acc, total::BIGINT FROM m
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total::BIGINT FROM m
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total,
                 (f0 * s0 + f1 * s1) / total, total::BIGINT FROM m
