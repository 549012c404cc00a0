-- Integer fields of export lines that are present but do not cast.
WITH t AS (
  SELECT file_name, line_no, value,
         CASE WHEN value LIKE '%' || chr(13) THEN value[1:length(value) - 1] ELSE value END AS text
  FROM contact_lines),
h AS (SELECT file_name, text AS header FROM t WHERE line_no = 1),
b AS (
  SELECT t.*, string_split(t.text, ';') AS f
  FROM t LEFT JOIN h USING (file_name)
  WHERE h.header IS NULL OR t.text <> h.header),
long AS (
  SELECT file_name, line_no, 'age' AS column_name, f[1] AS raw_text FROM b
  UNION ALL
  SELECT file_name, line_no, 'balance' AS column_name, f[6] AS raw_text FROM b
  UNION ALL
  SELECT file_name, line_no, 'day' AS column_name, f[10] AS raw_text FROM b
  UNION ALL
  SELECT file_name, line_no, 'duration' AS column_name, f[12] AS raw_text FROM b
  UNION ALL
  SELECT file_name, line_no, 'campaign' AS column_name, f[13] AS raw_text FROM b
  UNION ALL
  SELECT file_name, line_no, 'pdays' AS column_name, f[14] AS raw_text FROM b
  UNION ALL
  SELECT file_name, line_no, 'previous' AS column_name, f[15] AS raw_text FROM b)
SELECT file_name, line_no, column_name, raw_text FROM long
WHERE raw_text IS NOT NULL AND replace(trim(raw_text, ' '), '"', '') <> ''
  AND (CASE WHEN regexp_full_match(replace(trim(raw_text, ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(raw_text, ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(raw_text, ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(raw_text, ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IS NULL
