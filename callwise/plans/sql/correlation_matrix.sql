-- Pearson correlation of every ordered pair of contract columns, strings coded by code point.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
long AS (SELECT x.contact_id, u.* FROM cur x, LATERAL (VALUES ('age', x."age"::DOUBLE, NULL::VARCHAR), ('job', NULL::DOUBLE, x."job"), ('marital', NULL::DOUBLE, x."marital"), ('education', NULL::DOUBLE, x."education"), ('default', NULL::DOUBLE, x."default"), ('balance', x."balance"::DOUBLE, NULL::VARCHAR), ('housing', NULL::DOUBLE, x."housing"), ('loan', NULL::DOUBLE, x."loan"), ('contact', NULL::DOUBLE, x."contact"), ('day', x."day"::DOUBLE, NULL::VARCHAR), ('month', NULL::DOUBLE, x."month"), ('duration', x."duration"::DOUBLE, NULL::VARCHAR), ('campaign', x."campaign"::DOUBLE, NULL::VARCHAR), ('pdays', x."pdays"::DOUBLE, NULL::VARCHAR), ('previous', x."previous"::DOUBLE, NULL::VARCHAR), ('poutcome', NULL::DOUBLE, x."poutcome"), ('y', NULL::DOUBLE, x."y")) u(column_name, num, str)),
codes AS (
  SELECT column_name, str, (dense_rank() OVER (PARTITION BY column_name ORDER BY str) - 1) AS code
  FROM (SELECT DISTINCT column_name, str FROM long WHERE str IS NOT NULL)),
v AS (SELECT l.contact_id, l.column_name, coalesce(l.num, c.code::DOUBLE) AS val
      FROM long l LEFT JOIN codes c ON c.column_name = l.column_name AND c.str = l.str),
pairs AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, a.val AS x, b.val AS y
  FROM v a JOIN v b USING (contact_id)),
names AS (SELECT a.c AS column_a, b.c AS column_b FROM (VALUES ('age'), ('job'), ('marital'), ('education'), ('default'), ('balance'), ('housing'), ('loan'), ('contact'), ('day'), ('month'), ('duration'), ('campaign'), ('pdays'), ('previous'), ('poutcome'), ('y')) a(c),
                                                       (VALUES ('age'), ('job'), ('marital'), ('education'), ('default'), ('balance'), ('housing'), ('loan'), ('contact'), ('day'), ('month'), ('duration'), ('campaign'), ('pdays'), ('previous'), ('poutcome'), ('y')) b(c)),
r AS (
  SELECT column_a, column_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, corr(y, x) AS r
  FROM pairs GROUP BY ALL)
SELECT column_a, column_b,
       CASE WHEN coalesce(n, 0) < 2 OR isnan(r) THEN NULL WHEN column_a = column_b THEN 1.0
            ELSE greatest(-1.0, least(1.0, r)) END AS corr
FROM names LEFT JOIN r USING (column_a, column_b)
