-- Served predictions per class (null included) and model version.
WITH p AS (SELECT DISTINCT * FROM prediction_log),
c AS (SELECT model_version, prediction, count(*)::BIGINT AS count FROM p GROUP BY ALL)
SELECT model_version, prediction, count, count * 100.0 / sum(count) OVER (PARTITION BY model_version) AS pct
FROM c
