-- Every reason each scoring record is rejected, in field order (JSON functions).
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
       LATERAL (SELECT unnest(range(0, json_array_length(g.b, '$.customers')::BIGINT)) AS i) u),
checked AS (
  SELECT request_id, record_no, list_filter([
    CASE WHEN NOT (json_type(rec, '$."age"') IS NOT NULL AND json_type(rec, '$."age"') <> 'NULL') THEN 'missing:age' END,
    CASE WHEN (json_type(rec, '$."age"') IS NOT NULL AND json_type(rec, '$."age"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."age"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) WHEN json_type(rec, '$."age"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."age"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."age"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) END END) IS NULL THEN 'type:age' END,
    CASE WHEN (CASE WHEN json_type(rec, '$."age"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) WHEN json_type(rec, '$."age"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."age"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."age"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) END END) IS NOT NULL AND ((CASE WHEN json_type(rec, '$."age"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) WHEN json_type(rec, '$."age"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."age"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."age"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) END END) < 18 OR (CASE WHEN json_type(rec, '$."age"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) WHEN json_type(rec, '$."age"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."age"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."age"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."age"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."age"') AS INTEGER) END END) > 100) THEN 'range:age' END,
    CASE WHEN NOT (json_type(rec, '$."job"') IS NOT NULL AND json_type(rec, '$."job"') <> 'NULL') THEN 'missing:job' END,
    CASE WHEN (json_type(rec, '$."job"') IS NOT NULL AND json_type(rec, '$."job"') <> 'NULL') AND json_type(rec, '$."job"') <> 'VARCHAR' THEN 'type:job' END,
    CASE WHEN NOT (json_type(rec, '$."marital"') IS NOT NULL AND json_type(rec, '$."marital"') <> 'NULL') THEN 'missing:marital' END,
    CASE WHEN (json_type(rec, '$."marital"') IS NOT NULL AND json_type(rec, '$."marital"') <> 'NULL') AND json_type(rec, '$."marital"') <> 'VARCHAR' THEN 'type:marital' END,
    CASE WHEN NOT (json_type(rec, '$."education"') IS NOT NULL AND json_type(rec, '$."education"') <> 'NULL') THEN 'missing:education' END,
    CASE WHEN (json_type(rec, '$."education"') IS NOT NULL AND json_type(rec, '$."education"') <> 'NULL') AND json_type(rec, '$."education"') <> 'VARCHAR' THEN 'type:education' END,
    CASE WHEN NOT (json_type(rec, '$."default"') IS NOT NULL AND json_type(rec, '$."default"') <> 'NULL') THEN 'missing:default' END,
    CASE WHEN (json_type(rec, '$."default"') IS NOT NULL AND json_type(rec, '$."default"') <> 'NULL') AND json_type(rec, '$."default"') <> 'VARCHAR' THEN 'type:default' END,
    CASE WHEN NOT (json_type(rec, '$."balance"') IS NOT NULL AND json_type(rec, '$."balance"') <> 'NULL') THEN 'missing:balance' END,
    CASE WHEN (json_type(rec, '$."balance"') IS NOT NULL AND json_type(rec, '$."balance"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."balance"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."balance"') AS INTEGER) WHEN json_type(rec, '$."balance"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."balance"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."balance"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."balance"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."balance"') AS INTEGER) END END) IS NULL THEN 'type:balance' END,
    CASE WHEN NOT (json_type(rec, '$."housing"') IS NOT NULL AND json_type(rec, '$."housing"') <> 'NULL') THEN 'missing:housing' END,
    CASE WHEN (json_type(rec, '$."housing"') IS NOT NULL AND json_type(rec, '$."housing"') <> 'NULL') AND json_type(rec, '$."housing"') <> 'VARCHAR' THEN 'type:housing' END,
    CASE WHEN NOT (json_type(rec, '$."loan"') IS NOT NULL AND json_type(rec, '$."loan"') <> 'NULL') THEN 'missing:loan' END,
    CASE WHEN (json_type(rec, '$."loan"') IS NOT NULL AND json_type(rec, '$."loan"') <> 'NULL') AND json_type(rec, '$."loan"') <> 'VARCHAR' THEN 'type:loan' END,
    CASE WHEN NOT (json_type(rec, '$."contact"') IS NOT NULL AND json_type(rec, '$."contact"') <> 'NULL') THEN 'missing:contact' END,
    CASE WHEN (json_type(rec, '$."contact"') IS NOT NULL AND json_type(rec, '$."contact"') <> 'NULL') AND json_type(rec, '$."contact"') <> 'VARCHAR' THEN 'type:contact' END,
    CASE WHEN NOT (json_type(rec, '$."day"') IS NOT NULL AND json_type(rec, '$."day"') <> 'NULL') THEN 'missing:day' END,
    CASE WHEN (json_type(rec, '$."day"') IS NOT NULL AND json_type(rec, '$."day"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."day"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) WHEN json_type(rec, '$."day"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."day"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."day"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) END END) IS NULL THEN 'type:day' END,
    CASE WHEN (CASE WHEN json_type(rec, '$."day"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) WHEN json_type(rec, '$."day"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."day"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."day"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) END END) IS NOT NULL AND ((CASE WHEN json_type(rec, '$."day"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) WHEN json_type(rec, '$."day"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."day"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."day"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) END END) < 1 OR (CASE WHEN json_type(rec, '$."day"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) WHEN json_type(rec, '$."day"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."day"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."day"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."day"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."day"') AS INTEGER) END END) > 31) THEN 'range:day' END,
    CASE WHEN NOT (json_type(rec, '$."month"') IS NOT NULL AND json_type(rec, '$."month"') <> 'NULL') THEN 'missing:month' END,
    CASE WHEN (json_type(rec, '$."month"') IS NOT NULL AND json_type(rec, '$."month"') <> 'NULL') AND json_type(rec, '$."month"') <> 'VARCHAR' THEN 'type:month' END,
    CASE WHEN NOT (json_type(rec, '$."duration"') IS NOT NULL AND json_type(rec, '$."duration"') <> 'NULL') THEN 'missing:duration' END,
    CASE WHEN (json_type(rec, '$."duration"') IS NOT NULL AND json_type(rec, '$."duration"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."duration"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) WHEN json_type(rec, '$."duration"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."duration"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."duration"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) END END) IS NULL THEN 'type:duration' END,
    CASE WHEN (CASE WHEN json_type(rec, '$."duration"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) WHEN json_type(rec, '$."duration"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."duration"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."duration"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) END END) IS NOT NULL AND ((CASE WHEN json_type(rec, '$."duration"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) WHEN json_type(rec, '$."duration"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."duration"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."duration"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS INTEGER) END END) < 0) THEN 'range:duration' END,
    CASE WHEN NOT (json_type(rec, '$."campaign"') IS NOT NULL AND json_type(rec, '$."campaign"') <> 'NULL') THEN 'missing:campaign' END,
    CASE WHEN (json_type(rec, '$."campaign"') IS NOT NULL AND json_type(rec, '$."campaign"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."campaign"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) WHEN json_type(rec, '$."campaign"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."campaign"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."campaign"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) END END) IS NULL THEN 'type:campaign' END,
    CASE WHEN (CASE WHEN json_type(rec, '$."campaign"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) WHEN json_type(rec, '$."campaign"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."campaign"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."campaign"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) END END) IS NOT NULL AND ((CASE WHEN json_type(rec, '$."campaign"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) WHEN json_type(rec, '$."campaign"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."campaign"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."campaign"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."campaign"') AS INTEGER) END END) < 1) THEN 'range:campaign' END,
    CASE WHEN NOT (json_type(rec, '$."pdays"') IS NOT NULL AND json_type(rec, '$."pdays"') <> 'NULL') THEN 'missing:pdays' END,
    CASE WHEN (json_type(rec, '$."pdays"') IS NOT NULL AND json_type(rec, '$."pdays"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."pdays"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) WHEN json_type(rec, '$."pdays"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."pdays"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."pdays"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) END END) IS NULL THEN 'type:pdays' END,
    CASE WHEN (CASE WHEN json_type(rec, '$."pdays"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) WHEN json_type(rec, '$."pdays"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."pdays"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."pdays"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) END END) IS NOT NULL AND ((CASE WHEN json_type(rec, '$."pdays"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) WHEN json_type(rec, '$."pdays"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."pdays"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."pdays"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pdays"') AS INTEGER) END END) < -1) THEN 'range:pdays' END,
    CASE WHEN NOT (json_type(rec, '$."previous"') IS NOT NULL AND json_type(rec, '$."previous"') <> 'NULL') THEN 'missing:previous' END,
    CASE WHEN (json_type(rec, '$."previous"') IS NOT NULL AND json_type(rec, '$."previous"') <> 'NULL') AND (CASE WHEN json_type(rec, '$."previous"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) WHEN json_type(rec, '$."previous"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."previous"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."previous"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) END END) IS NULL THEN 'type:previous' END,
    CASE WHEN (CASE WHEN json_type(rec, '$."previous"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) WHEN json_type(rec, '$."previous"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."previous"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."previous"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) END END) IS NOT NULL AND ((CASE WHEN json_type(rec, '$."previous"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) WHEN json_type(rec, '$."previous"') = 'DOUBLE' THEN CASE WHEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)) AND TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS DOUBLE)::INTEGER END WHEN json_type(rec, '$."previous"') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(rec, '$."previous"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."previous"') AS INTEGER) END END) < 0) THEN 'range:previous' END,
    CASE WHEN NOT (json_type(rec, '$."poutcome"') IS NOT NULL AND json_type(rec, '$."poutcome"') <> 'NULL') THEN 'missing:poutcome' END,
    CASE WHEN (json_type(rec, '$."poutcome"') IS NOT NULL AND json_type(rec, '$."poutcome"') <> 'NULL') AND json_type(rec, '$."poutcome"') <> 'VARCHAR' THEN 'type:poutcome' END], lambda s: s IS NOT NULL)::VARCHAR[] AS reasons
  FROM recs)
SELECT request_id, record_no::INT AS record_no, len(reasons) = 0 AS valid, reasons FROM checked
UNION ALL
SELECT request_id, NULL::INT, false, ['malformed']::VARCHAR[] FROM shaped WHERE NOT ok
