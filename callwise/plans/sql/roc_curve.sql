-- ROC points per model version from a start point at +Infinity, collinear points dropped.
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
pts AS (
  SELECT model_version, threshold, tp, fp, pp, nn FROM c
  UNION ALL
  SELECT model_version, 'inf'::DOUBLE, 0, 0, max(pp), max(nn) FROM c GROUP BY model_version),
o AS (
  SELECT *, lag(fp) OVER w AS fp0, lead(fp) OVER w AS fp2, lag(tp) OVER w AS tp0, lead(tp) OVER w AS tp2
  FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC)),
k AS (SELECT * FROM o WHERE fp0 IS NULL OR fp2 IS NULL OR fp0 - 2 * fp + fp2 <> 0 OR tp0 - 2 * tp + tp2 <> 0)
SELECT model_version, (row_number() OVER (PARTITION BY model_version ORDER BY threshold DESC) - 1)::INT AS point,
       threshold, fp / nullif(nn, 0) AS fpr, tp / nullif(pp, 0) AS tpr
FROM k
