-- The cut-off with the best F1 per model version, by trying every served probability.
WITH c AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) = 1),
s AS (
  SELECT DISTINCT p.prediction_id, p.model_version, p.probability AS p, (c.y = 'yes')::INT AS y
  FROM prediction_log p JOIN c USING (contact_id) WHERE p.probability IS NOT NULL AND c.y IN ('yes', 'no')),
v AS (
  SELECT model_version, count(*) AS rows, sum(y) AS pos,
         coalesce(2 * sum(y) FILTER (p > 0.5) / nullif(count(*) FILTER (p > 0.5) + sum(y), 0), 0) AS default_f1
  FROM s GROUP BY 1),
t AS (
  SELECT a.model_version, a.p AS threshold, count(*) AS selected, sum(b.y) AS tp
  FROM (SELECT DISTINCT model_version, p FROM s) a JOIN s b ON a.model_version = b.model_version AND b.p >= a.p
  GROUP BY 1, 2)
SELECT model_version, rows, threshold, selected, tp / selected AS precision, coalesce(tp / nullif(pos, 0), 0) AS recall,
       coalesce(2 * tp / nullif(selected + pos, 0), 0) AS f1, default_f1
FROM t JOIN v USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1
