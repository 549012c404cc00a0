-- Typed customer records of every logged request (JSON functions); malformed bodies kept.
WITH r AS (SELECT DISTINCT request_id, endpoint, body FROM score_requests),
j AS (SELECT request_id, endpoint, CASE WHEN json_valid(trim(body)) AND trim(body) <> '' THEN trim(body) END AS b FROM r),
k AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS is_object FROM j),
shaped AS (
  SELECT *, (endpoint = '/predict' AND is_object)
            OR (endpoint = '/predict_batch' AND is_object
                AND coalesce(json_type(CASE WHEN is_object THEN b END, '$.customers') = 'ARRAY', false)
                AND coalesce(json_array_length(CASE WHEN is_object THEN b END, '$.customers'), 0) > 0) AS ok
  FROM k),
good AS (SELECT request_id, endpoint, b FROM shaped WHERE ok),
recs AS (
  SELECT request_id, 0 AS record_no, b AS rec FROM good WHERE endpoint = '/predict'
  UNION ALL
  SELECT request_id, u.i AS record_no, json_extract(b, '$.customers[' || u.i || ']') AS rec
  FROM (SELECT * FROM good WHERE endpoint = '/predict_batch') g,
       LATERAL (SELECT unnest(range(0, json_array_length(g.b, '$.customers')::BIGINT)) AS i) u)
SELECT request_id, record_no::INT AS record_no, NULL::VARCHAR AS parse_error,
       CASE WHEN json_type(rec, '$."age"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) WHEN json_type(rec, '$."age"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."age"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."age"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) END END AS "age",
       CASE WHEN json_type(rec, '$."job"') = 'VARCHAR' THEN json_extract_string(rec, '$."job"') END AS "job",
       CASE WHEN json_type(rec, '$."marital"') = 'VARCHAR' THEN json_extract_string(rec, '$."marital"') END AS "marital",
       CASE WHEN json_type(rec, '$."education"') = 'VARCHAR' THEN json_extract_string(rec, '$."education"') END AS "education",
       CASE WHEN json_type(rec, '$."default"') = 'VARCHAR' THEN json_extract_string(rec, '$."default"') END AS "default",
       CASE WHEN json_type(rec, '$."balance"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."balance"') AS INTEGER) WHEN json_type(rec, '$."balance"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."balance"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."balance"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."balance"') AS INTEGER) END END AS "balance",
       CASE WHEN json_type(rec, '$."housing"') = 'VARCHAR' THEN json_extract_string(rec, '$."housing"') END AS "housing",
       CASE WHEN json_type(rec, '$."loan"') = 'VARCHAR' THEN json_extract_string(rec, '$."loan"') END AS "loan",
       CASE WHEN json_type(rec, '$."contact"') = 'VARCHAR' THEN json_extract_string(rec, '$."contact"') END AS "contact",
       CASE WHEN json_type(rec, '$."day"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) WHEN json_type(rec, '$."day"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."day"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."day"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) END END AS "day",
       CASE WHEN json_type(rec, '$."month"') = 'VARCHAR' THEN json_extract_string(rec, '$."month"') END AS "month",
       CASE WHEN json_type(rec, '$."duration"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) WHEN json_type(rec, '$."duration"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."duration"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."duration"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) END END AS "duration",
       CASE WHEN json_type(rec, '$."campaign"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) WHEN json_type(rec, '$."campaign"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."campaign"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."campaign"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) END END AS "campaign",
       CASE WHEN json_type(rec, '$."pdays"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) WHEN json_type(rec, '$."pdays"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."pdays"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."pdays"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) END END AS "pdays",
       CASE WHEN json_type(rec, '$."previous"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) WHEN json_type(rec, '$."previous"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."previous"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."previous"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) END END AS "previous",
       CASE WHEN json_type(rec, '$."poutcome"') = 'VARCHAR' THEN json_extract_string(rec, '$."poutcome"') END AS "poutcome"
FROM recs
UNION ALL
SELECT request_id, NULL::INT, 'malformed', NULL::INTEGER AS "age", NULL::VARCHAR AS "job", NULL::VARCHAR AS "marital", NULL::VARCHAR AS "education", NULL::VARCHAR AS "default", NULL::INTEGER AS "balance", NULL::VARCHAR AS "housing", NULL::VARCHAR AS "loan", NULL::VARCHAR AS "contact", NULL::INTEGER AS "day", NULL::VARCHAR AS "month", NULL::INTEGER AS "duration", NULL::INTEGER AS "campaign", NULL::INTEGER AS "pdays", NULL::INTEGER AS "previous", NULL::VARCHAR AS "poutcome" FROM shaped WHERE NOT ok
