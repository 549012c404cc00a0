-- Codes fitted on pre-2024 clean calls applied to 2024 calls; values without a code flagged.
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
d AS (SELECT DISTINCT u.column_name, u.value FROM clean, LATERAL (VALUES ('job', "job"), ('marital', "marital"), ('education', "education"), ('default', "default"), ('housing', "housing"), ('loan', "loan"), ('contact', "contact"), ('month', "month"), ('poutcome', "poutcome")) u(column_name, value)
      WHERE contact_ts < TIMESTAMP '2024-01-01'),
codes AS (SELECT column_name, value, (dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM d)
SELECT x.contact_id, k0.code AS job_code, k1.code AS marital_code, k2.code AS education_code, k3.code AS default_code, k4.code AS housing_code, k5.code AS loan_code, k6.code AS contact_code, k7.code AS month_code, k8.code AS poutcome_code,
       list_filter([CASE WHEN k0.code IS NULL THEN 'job' END, CASE WHEN k1.code IS NULL THEN 'marital' END, CASE WHEN k2.code IS NULL THEN 'education' END, CASE WHEN k3.code IS NULL THEN 'default' END, CASE WHEN k4.code IS NULL THEN 'housing' END, CASE WHEN k5.code IS NULL THEN 'loan' END, CASE WHEN k6.code IS NULL THEN 'contact' END, CASE WHEN k7.code IS NULL THEN 'month' END, CASE WHEN k8.code IS NULL THEN 'poutcome' END], lambda s: s IS NOT NULL)::VARCHAR[] AS unseen
FROM cur x
  LEFT JOIN codes k0 ON k0.column_name = 'job' AND k0.value = x."job"
  LEFT JOIN codes k1 ON k1.column_name = 'marital' AND k1.value = x."marital"
  LEFT JOIN codes k2 ON k2.column_name = 'education' AND k2.value = x."education"
  LEFT JOIN codes k3 ON k3.column_name = 'default' AND k3.value = x."default"
  LEFT JOIN codes k4 ON k4.column_name = 'housing' AND k4.value = x."housing"
  LEFT JOIN codes k5 ON k5.column_name = 'loan' AND k5.value = x."loan"
  LEFT JOIN codes k6 ON k6.column_name = 'contact' AND k6.value = x."contact"
  LEFT JOIN codes k7 ON k7.column_name = 'month' AND k7.value = x."month"
  LEFT JOIN codes k8 ON k8.column_name = 'poutcome' AND k8.value = x."poutcome"
WHERE x.contact_ts >= TIMESTAMP '2024-01-01'
