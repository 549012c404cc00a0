-- Export lines that cannot become clean call records, with every reason (bounds and domains from contract_columns).
WITH t AS (
  SELECT file_name, line_no, value,
         CASE WHEN value LIKE '%' || chr(13) THEN value[1:length(value) - 1] ELSE value END AS text
  FROM contact_lines),
h AS (SELECT file_name, text AS header FROM t WHERE line_no = 1),
b AS (
  SELECT t.*, string_split(t.text, ';') AS f
  FROM t LEFT JOIN h USING (file_name)
  WHERE h.header IS NULL OR t.text <> h.header),
p AS (
  SELECT file_name, line_no, value, len(f) AS field_count,
         replace(trim(f[1], ' '), '"', '') AS "age",
         replace(trim(f[2], ' '), '"', '') AS "job",
         replace(trim(f[3], ' '), '"', '') AS "marital",
         replace(trim(f[4], ' '), '"', '') AS "education",
         replace(trim(f[5], ' '), '"', '') AS "default",
         replace(trim(f[6], ' '), '"', '') AS "balance",
         replace(trim(f[7], ' '), '"', '') AS "housing",
         replace(trim(f[8], ' '), '"', '') AS "loan",
         replace(trim(f[9], ' '), '"', '') AS "contact",
         replace(trim(f[10], ' '), '"', '') AS "day",
         replace(trim(f[11], ' '), '"', '') AS "month",
         replace(trim(f[12], ' '), '"', '') AS "duration",
         replace(trim(f[13], ' '), '"', '') AS "campaign",
         replace(trim(f[14], ' '), '"', '') AS "pdays",
         replace(trim(f[15], ' '), '"', '') AS "previous",
         replace(trim(f[16], ' '), '"', '') AS "poutcome",
         replace(trim(f[17], ' '), '"', '') AS "y"
  FROM b),
long AS (SELECT p.file_name, p.line_no, p.value, p.field_count, u.* FROM p, LATERAL (VALUES ('age', "age", CASE WHEN regexp_full_match("age", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("age", '^[+-]?', 0) || CASE WHEN regexp_extract("age", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("age", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('job', "job", NULL::INTEGER), ('marital', "marital", NULL::INTEGER), ('education', "education", NULL::INTEGER), ('default', "default", NULL::INTEGER), ('balance', "balance", CASE WHEN regexp_full_match("balance", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("balance", '^[+-]?', 0) || CASE WHEN regexp_extract("balance", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("balance", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('housing', "housing", NULL::INTEGER), ('loan', "loan", NULL::INTEGER), ('contact', "contact", NULL::INTEGER), ('day', "day", CASE WHEN regexp_full_match("day", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("day", '^[+-]?', 0) || CASE WHEN regexp_extract("day", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("day", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('month', "month", NULL::INTEGER), ('duration', "duration", CASE WHEN regexp_full_match("duration", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("duration", '^[+-]?', 0) || CASE WHEN regexp_extract("duration", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("duration", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('campaign', "campaign", CASE WHEN regexp_full_match("campaign", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("campaign", '^[+-]?', 0) || CASE WHEN regexp_extract("campaign", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("campaign", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('pdays', "pdays", CASE WHEN regexp_full_match("pdays", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("pdays", '^[+-]?', 0) || CASE WHEN regexp_extract("pdays", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("pdays", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('previous', "previous", CASE WHEN regexp_full_match("previous", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_extract("previous", '^[+-]?', 0) || CASE WHEN regexp_extract("previous", '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract("previous", '^[+-]?([0-9]*)', 1) END AS INTEGER) END), ('poutcome', "poutcome", NULL::INTEGER), ('y', "y", NULL::INTEGER)) u(column_name, v, n)),
r AS (
  SELECT l.file_name, l.line_no, l.value, l.field_count,
         CASE WHEN l.v IS NULL OR l.v = '' OR (cc.dtype = 'integer' AND l.n IS NULL) THEN 'null_field' END AS r1,
         CASE WHEN cc.dtype = 'integer' AND l.v IS NOT NULL AND l.v <> '' AND l.n IS NULL THEN 'bad_number' END AS r2,
         CASE WHEN cc.dtype = 'integer' AND l.n IS NOT NULL
                   AND ((cc.min_value IS NOT NULL AND l.n < cc.min_value) OR (cc.max_value IS NOT NULL AND l.n > cc.max_value))
              THEN 'out_of_range' END AS r3,
         CASE WHEN cc.dtype = 'string' AND cc.allowed_values IS NOT NULL AND l.v IS NOT NULL
                   AND NOT list_contains(cc.allowed_values, l.v) THEN 'off_domain' END AS r4
  FROM long l LEFT JOIN contract_columns cc USING (column_name)),
g AS (
  SELECT file_name, line_no, value,
         list_sort(list_distinct(list_filter(
           flatten(list([r1, r2, r3, r4])) || [CASE WHEN max(field_count) <> 17 THEN 'field_count' END],
           lambda s: s IS NOT NULL))) AS reasons
  FROM r GROUP BY file_name, line_no, value)
SELECT file_name, line_no, value, reasons FROM g WHERE len(reasons) > 0
