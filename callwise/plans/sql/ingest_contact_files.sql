-- Typed call table from the export lines; rows with null age or y dropped.
WITH t AS (
  SELECT file_name, line_no, value,
         CASE WHEN value LIKE '%' || chr(13) THEN value[1:length(value) - 1] ELSE value END AS text
  FROM contact_lines),
h AS (SELECT file_name, text AS header FROM t WHERE line_no = 1),
b AS (
  SELECT t.*, string_split(t.text, ';') AS f
  FROM t LEFT JOIN h USING (file_name)
  WHERE h.header IS NULL OR t.text <> h.header),
typed AS (
  SELECT file_name, line_no,
       CASE WHEN regexp_full_match(replace(trim(f[1], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[1], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[1], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[1], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "age",
       replace(trim(f[2], ' '), '"', '') AS "job",
       replace(trim(f[3], ' '), '"', '') AS "marital",
       replace(trim(f[4], ' '), '"', '') AS "education",
       replace(trim(f[5], ' '), '"', '') AS "default",
       CASE WHEN regexp_full_match(replace(trim(f[6], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[6], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[6], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[6], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "balance",
       replace(trim(f[7], ' '), '"', '') AS "housing",
       replace(trim(f[8], ' '), '"', '') AS "loan",
       replace(trim(f[9], ' '), '"', '') AS "contact",
       CASE WHEN regexp_full_match(replace(trim(f[10], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[10], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[10], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[10], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "day",
       replace(trim(f[11], ' '), '"', '') AS "month",
       CASE WHEN regexp_full_match(replace(trim(f[12], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[12], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[12], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[12], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "duration",
       CASE WHEN regexp_full_match(replace(trim(f[13], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[13], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[13], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[13], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "campaign",
       CASE WHEN regexp_full_match(replace(trim(f[14], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[14], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[14], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[14], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "pdays",
       CASE WHEN regexp_full_match(replace(trim(f[15], ' '), '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(replace(trim(f[15], ' '), '"', ''), '^[+-]?', 0) || CASE WHEN regexp_extract(replace(trim(f[15], ' '), '"', ''), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(replace(trim(f[15], ' '), '"', ''), '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS "previous",
       replace(trim(f[16], ' '), '"', '') AS "poutcome",
       replace(trim(f[17], ' '), '"', '') AS "y"
  FROM b)
SELECT * FROM typed WHERE age IS NOT NULL AND y IS NOT NULL
