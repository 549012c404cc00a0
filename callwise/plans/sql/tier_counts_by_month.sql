-- Served predictions per month, model version and confidence tier.
WITH p AS (SELECT DISTINCT * FROM prediction_log WHERE probability IS NOT NULL)
SELECT date_trunc('month', scored_ts)::DATE AS month, model_version,
       CASE WHEN probability >= 0.7 THEN 'High' WHEN probability >= 0.5 THEN 'Medium' ELSE 'Low' END AS tier,
       count(*)::BIGINT AS count
FROM p GROUP BY ALL
