-- Calls per client and month over the latest load of each call.
WITH c AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) = 1)
SELECT client_id, CAST(date_trunc('month', contact_ts) AS DATE) AS month, count(*) AS calls,
       client_id = 1000000000 AS placeholder
FROM c GROUP BY ALL
