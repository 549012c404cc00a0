-- Segments of one to three conditions with at least 1% of the calls, a share of
-- yes of 0.25 or more, and a greater share than each segment with fewer of them.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1 AND y IN ('yes', 'no')),
long AS (
  SELECT contact_id, (y = 'yes')::INT AS hit, u.f, u.f || '=' || u.v AS c
  FROM cur, LATERAL (VALUES ('job', job), ('marital', marital), ('education', education), ('default', "default"),
                            ('housing', housing), ('loan', loan), ('poutcome', poutcome)) u(f, v)
  WHERE u.v IS NOT NULL),
one AS (SELECT c AS a, NULL::VARCHAR AS b, NULL::VARCHAR AS d, count(*) AS n, sum(hit) AS h FROM long GROUP BY ALL),
two AS (
  SELECT x.c AS a, y.c AS b, NULL::VARCHAR AS d, count(*) AS n, sum(x.hit) AS h
  FROM long x JOIN long y ON x.contact_id = y.contact_id AND x.f < y.f GROUP BY ALL),
three AS (
  SELECT x.c AS a, y.c AS b, z.c AS d, count(*) AS n, sum(x.hit) AS h
  FROM long x JOIN long y ON x.contact_id = y.contact_id AND x.f < y.f
       JOIN long z ON x.contact_id = z.contact_id AND y.f < z.f GROUP BY ALL),
seg AS (SELECT *, h / n AS rate FROM (FROM one UNION ALL FROM two UNION ALL FROM three)),
total AS (SELECT count(*) AS n, avg((y = 'yes')::INT) AS rate FROM cur)
SELECT concat_ws(' & ', s.a, s.b, s.d) AS segment, s.n::BIGINT AS calls, s.h::BIGINT AS subscriptions,
       s.rate, s.rate / t.rate AS lift
FROM seg s, total t
WHERE s.n >= 0.01 * t.n AND s.rate >= 0.25 AND s.rate > t.rate
  AND NOT EXISTS (
    SELECT 1 FROM seg p
    WHERE p.rate >= s.rate
      AND len(list_filter([p.a, p.b, p.d], lambda x: x IS NOT NULL)) < len(list_filter([s.a, s.b, s.d], lambda x: x IS NOT NULL))
      AND list_has_all([s.a, s.b, s.d], list_filter([p.a, p.b, p.d], lambda x: x IS NOT NULL)))
