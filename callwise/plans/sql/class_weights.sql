-- Balanced class weights of the clean current calls.
-- Clean rows meet the bounds and domains read from contract_columns.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC) AS rn FROM contacts)
  WHERE rn = 1),
clean AS (
  SELECT x.*, CASE WHEN x.y = 'yes' THEN 1 ELSE 0 END AS label
  FROM cur x
  WHERE (
    SELECT bool_and(CASE
      WHEN cc.dtype = 'integer' THEN u.iv IS NOT NULL AND (cc.min_value IS NULL OR u.iv >= cc.min_value)
                                     AND (cc.max_value IS NULL OR u.iv <= cc.max_value)
      WHEN cc.dtype = 'string' THEN u.sv IS NOT NULL AND (cc.allowed_values IS NULL OR list_contains(cc.allowed_values, u.sv))
      ELSE coalesce(u.iv::VARCHAR, u.sv) IS NOT NULL END)
    FROM (VALUES ('age', x."age"::BIGINT, NULL::VARCHAR), ('job', NULL::BIGINT, x."job"), ('marital', NULL::BIGINT, x."marital"), ('education', NULL::BIGINT, x."education"), ('default', NULL::BIGINT, x."default"), ('balance', x."balance"::BIGINT, NULL::VARCHAR), ('housing', NULL::BIGINT, x."housing"), ('loan', NULL::BIGINT, x."loan"), ('contact', NULL::BIGINT, x."contact"), ('day', x."day"::BIGINT, NULL::VARCHAR), ('month', NULL::BIGINT, x."month"), ('duration', x."duration"::BIGINT, NULL::VARCHAR), ('campaign', x."campaign"::BIGINT, NULL::VARCHAR), ('pdays', x."pdays"::BIGINT, NULL::VARCHAR), ('previous', x."previous"::BIGINT, NULL::VARCHAR), ('poutcome', NULL::BIGINT, x."poutcome"), ('y', NULL::BIGINT, x."y")) u(column_name, iv, sv) JOIN contract_columns cc USING (column_name))),
c AS (SELECT label, count(*)::BIGINT AS count FROM clean GROUP BY label)
SELECT label, count, sum(count) OVER () / (count(*) OVER () * count) AS weight FROM c
