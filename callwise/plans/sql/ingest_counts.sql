-- Audit row of what ingest reads, removes as headers and drops for null age or y.
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN value LIKE '%' || chr(13) THEN value[1:length(value) - 1] ELSE value END AS text
  FROM contact_lines),
h AS (SELECT file_name, text AS header FROM t WHERE line_no = 1),
x AS (
  SELECT coalesce(t.text = h.header, false) AS is_header,
         replace(trim(string_split(t.text, ';')[1], ' '), '"', '') AS age_text,
         len(string_split(t.text, ';')) < 17 AS y_missing
  FROM t LEFT JOIN h USING (file_name)),
y AS (
  SELECT *, CASE WHEN regexp_full_match(age_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(regexp_extract(age_text, '^[+-]?', 0) ||
                               CASE WHEN regexp_extract(age_text, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                                    ELSE regexp_extract(age_text, '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS age
  FROM x)
SELECT count(*)::BIGINT AS lines_read, count(*) FILTER (WHERE is_header)::BIGINT AS header_lines,
       count(*) FILTER (WHERE NOT is_header)::BIGINT AS parsed_rows,
       count(*) FILTER (WHERE NOT is_header AND age IS NULL)::BIGINT AS null_age_rows,
       count(*) FILTER (WHERE NOT is_header AND y_missing)::BIGINT AS null_y_rows,
       count(*) FILTER (WHERE NOT is_header AND (age IS NULL OR y_missing))::BIGINT AS dropped_rows,
       count(*) FILTER (WHERE NOT is_header AND NOT (age IS NULL OR y_missing))::BIGINT AS kept_rows
FROM y
