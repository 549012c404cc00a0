-- Every served prediction with the first outcome loaded within 30 days of its score.
WITH served AS (
  SELECT DISTINCT prediction_id, contact_id, model_version, scored_ts, prediction
  FROM prediction_log WHERE prediction IS NOT NULL),
known AS (SELECT DISTINCT contact_id, loaded_ts, y FROM contacts WHERE y IN ('yes', 'no')),
ranked AS (
  SELECT s.*, k.y AS actual, k.loaded_ts AS outcome_ts,
         row_number() OVER (PARTITION BY s.prediction_id ORDER BY k.loaded_ts NULLS LAST) AS rn
  FROM served s LEFT JOIN known k
    ON k.contact_id = s.contact_id AND k.loaded_ts <= s.scored_ts + INTERVAL 30 DAY)
SELECT prediction_id, contact_id, model_version, scored_ts, prediction, actual, outcome_ts,
       prediction = actual AS correct
FROM ranked WHERE rn = 1
