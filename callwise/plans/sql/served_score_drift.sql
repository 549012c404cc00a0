-- KS drift of served probabilities per model version and month against the version's first month.
WITH p AS (SELECT DISTINCT * FROM prediction_log WHERE probability IS NOT NULL),
c AS (SELECT model_version, date_trunc('month', scored_ts)::DATE AS month, probability AS x, count(*) AS cnt FROM p GROUP BY ALL),
f AS (SELECT model_version, min(month) AS first FROM c GROUP BY model_version),
base AS (SELECT c.model_version, x, cnt AS r FROM c JOIN f USING (model_version) WHERE month = first),
now AS (SELECT c.model_version, month, x, cnt AS k FROM c JOIN f USING (model_version) WHERE month > first),
groups AS (SELECT DISTINCT model_version, month FROM now),
both_ AS (
  SELECT model_version, month, x, sum(r) AS r, sum(k) AS k FROM (
    SELECT g.model_version, g.month, b.x, b.r, 0 AS k FROM groups g JOIN base b USING (model_version)
    UNION ALL SELECT model_version, month, x, 0, k FROM now) GROUP BY ALL),
run AS (
  SELECT model_version, month, sum(r) OVER w AS rc, sum(k) OVER w AS kc,
         sum(r) OVER (PARTITION BY model_version, month) AS m, sum(k) OVER (PARTITION BY model_version, month) AS n
  FROM both_ WINDOW w AS (PARTITION BY model_version, month ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT model_version, month, max(n)::BIGINT AS n, max(m)::BIGINT AS m, max(abs(rc / m - kc / n)) AS statistic
      FROM run GROUP BY ALL),
l AS (SELECT *, statistic * sqrt(n * m / (n + m)) AS lam FROM d),
q AS (SELECT model_version, month, n, m, statistic, CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
           SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k)
         ), 0), 1) END AS p_value FROM l)
SELECT model_version, month, n, m, statistic, p_value, p_value < 0.05 AS drift FROM q
