-- Registered version with the highest test F1; the earliest trained wins ties.
SELECT version, model_name, sampler, test_metrics.f1 AS f1
FROM model_registry
WHERE test_metrics.f1 IS NOT NULL
ORDER BY test_metrics.f1 DESC, trained_ts ASC
LIMIT 1
