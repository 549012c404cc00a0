-- Actual-by-predicted counts with zero cells and their share per model version.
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
cells AS (
  SELECT v.model_version, a.actual, b.predicted
  FROM (SELECT DISTINCT model_version FROM lab) v,
       (VALUES ('no'), ('yes')) a(actual), (VALUES ('no'), ('yes')) b(predicted)),
c AS (
  SELECT model_version, CASE WHEN label = 1 THEN 'yes' ELSE 'no' END AS actual,
         CASE WHEN pred = 1 THEN 'yes' ELSE 'no' END AS predicted, count(*) AS n
  FROM lab GROUP BY ALL)
SELECT cells.model_version, cells.actual, cells.predicted, coalesce(n, 0)::BIGINT AS count,
       coalesce(n, 0) * 100.0 / sum(coalesce(n, 0)) OVER (PARTITION BY cells.model_version) AS pct
FROM cells LEFT JOIN c USING (model_version, actual, predicted)
