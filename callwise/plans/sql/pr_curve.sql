-- Precision-recall points per model version down to full recall, with the trapezoid area.
WITH p AS (SELECT DISTINCT * FROM prediction_log),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
lab AS (
  SELECT p.model_version, p.probability, CASE WHEN c.y = 'yes' THEN 1 ELSE 0 END AS label
  FROM p JOIN cur c USING (contact_id)
  WHERE c.y IN ('yes', 'no') AND p.probability IS NOT NULL),
s AS (SELECT model_version, probability, sum(label) AS pos, sum(1 - label) AS neg FROM lab GROUP BY ALL),
c AS (
  SELECT model_version, probability::DOUBLE AS threshold,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS pp, sum(neg) OVER (PARTITION BY model_version) AS nn
  FROM s
  WINDOW w AS (PARTITION BY model_version ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT model_version, max(threshold) FILTER (WHERE tp = pp) AS full_at FROM c WHERE pp > 0 GROUP BY model_version),
kept AS (
  SELECT c.model_version, c.threshold, tp / (tp + fp) AS precision, tp / pp AS recall
  FROM c JOIN f USING (model_version) WHERE c.threshold >= f.full_at),
pts AS (SELECT * FROM kept UNION ALL SELECT DISTINCT model_version, NULL::DOUBLE, 1.0, 0.0 FROM kept),
o AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY threshold ASC NULLS LAST) - 1 AS point FROM pts),
a AS (
  SELECT *, (recall - lead(recall) OVER w) * (precision + lead(precision) OVER w) / 2 AS area
  FROM o WINDOW w AS (PARTITION BY model_version ORDER BY point))
SELECT model_version, point::INT AS point, threshold, precision, recall,
       sum(coalesce(area, 0)) OVER (PARTITION BY model_version) AS pr_auc
FROM a
