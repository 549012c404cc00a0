-- Confidence tier of each served prediction.
SELECT DISTINCT prediction_id, probability,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.7 THEN 'High'
            WHEN probability >= 0.5 THEN 'Medium' ELSE 'Low' END AS tier
FROM prediction_log
