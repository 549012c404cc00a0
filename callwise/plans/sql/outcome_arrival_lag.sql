-- Days from a call to the first load carrying its outcome, per calendar month of the call.
WITH per_call AS (
  SELECT contact_id, min(contact_ts) AS call_ts,
         min(loaded_ts) FILTER (WHERE y IN ('yes', 'no')) AS first_outcome_ts
  FROM contacts GROUP BY contact_id),
l AS (SELECT *, date_diff('day', call_ts::DATE, first_outcome_ts::DATE) AS lag FROM per_call)
SELECT date_trunc('month', call_ts)::DATE AS month, count(*)::BIGINT AS calls, count(lag)::BIGINT AS with_outcome,
       quantile_cont(lag, 0.5) AS median_lag_days, quantile_cont(lag, 0.9) AS p90_lag_days,
       count(*) FILTER (WHERE lag > 30) / nullif(count(lag), 0) AS late_share
FROM l GROUP BY ALL
