-- Exact ROC-AUC of served probabilities per model version; ties count one half.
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
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s)
SELECT model_version, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       sum(pos * (below + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
FROM r GROUP BY model_version
