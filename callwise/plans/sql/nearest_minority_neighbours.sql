-- Brute force: the five nearest other subscriber calls of each clean subscriber call.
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
d AS (SELECT DISTINCT u.column_name, u.value FROM clean, LATERAL (VALUES ('job', "job"), ('marital', "marital"), ('education', "education"), ('default', "default"), ('housing', "housing"), ('loan', "loan"), ('contact', "contact"), ('month', "month"), ('poutcome', "poutcome")) u(column_name, value)),
codes AS (SELECT column_name, value, (dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM d),
m AS (
  SELECT x.contact_id, x."age", k0.code AS "job", k1.code AS "marital", k2.code AS "education", k3.code AS "default", x."balance", k4.code AS "housing", k5.code AS "loan", k6.code AS "contact", x."day", k7.code AS "month", x."duration", x."campaign", x."pdays", x."previous", k8.code AS "poutcome"
  FROM clean x
  LEFT JOIN codes k0 ON k0.column_name = 'job' AND k0.value = x."job"
  LEFT JOIN codes k1 ON k1.column_name = 'marital' AND k1.value = x."marital"
  LEFT JOIN codes k2 ON k2.column_name = 'education' AND k2.value = x."education"
  LEFT JOIN codes k3 ON k3.column_name = 'default' AND k3.value = x."default"
  LEFT JOIN codes k4 ON k4.column_name = 'housing' AND k4.value = x."housing"
  LEFT JOIN codes k5 ON k5.column_name = 'loan' AND k5.value = x."loan"
  LEFT JOIN codes k6 ON k6.column_name = 'contact' AND k6.value = x."contact"
  LEFT JOIN codes k7 ON k7.column_name = 'month' AND k7.value = x."month"
  LEFT JOIN codes k8 ON k8.column_name = 'poutcome' AND k8.value = x."poutcome"
  WHERE x.label = 1),
pairs AS (
  SELECT a.contact_id, b.contact_id AS neighbour_id, (a."age" - b."age")::BIGINT * (a."age" - b."age")::BIGINT + (a."job" - b."job")::BIGINT * (a."job" - b."job")::BIGINT + (a."marital" - b."marital")::BIGINT * (a."marital" - b."marital")::BIGINT + (a."education" - b."education")::BIGINT * (a."education" - b."education")::BIGINT + (a."default" - b."default")::BIGINT * (a."default" - b."default")::BIGINT + (a."balance" - b."balance")::BIGINT * (a."balance" - b."balance")::BIGINT + (a."housing" - b."housing")::BIGINT * (a."housing" - b."housing")::BIGINT + (a."loan" - b."loan")::BIGINT * (a."loan" - b."loan")::BIGINT + (a."contact" - b."contact")::BIGINT * (a."contact" - b."contact")::BIGINT + (a."day" - b."day")::BIGINT * (a."day" - b."day")::BIGINT + (a."month" - b."month")::BIGINT * (a."month" - b."month")::BIGINT + (a."duration" - b."duration")::BIGINT * (a."duration" - b."duration")::BIGINT + (a."campaign" - b."campaign")::BIGINT * (a."campaign" - b."campaign")::BIGINT + (a."pdays" - b."pdays")::BIGINT * (a."pdays" - b."pdays")::BIGINT + (a."previous" - b."previous")::BIGINT * (a."previous" - b."previous")::BIGINT + (a."poutcome" - b."poutcome")::BIGINT * (a."poutcome" - b."poutcome")::BIGINT AS d2
  FROM m a JOIN m b ON a.contact_id <> b.contact_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY d2, neighbour_id) AS rank FROM pairs)
SELECT contact_id, rank::INT AS rank, neighbour_id, sqrt(d2) AS distance FROM ranked WHERE rank <= 5
