-- Non-header export lines split into the 17 cleaned text fields.
WITH t AS (
  SELECT file_name, line_no, value,
         CASE WHEN value LIKE '%' || chr(13) THEN value[1:length(value) - 1] ELSE value END AS text
  FROM contact_lines),
h AS (SELECT file_name, text AS header FROM t WHERE line_no = 1),
b AS (
  SELECT t.*, string_split(t.text, ';') AS f
  FROM t LEFT JOIN h USING (file_name)
  WHERE h.header IS NULL OR t.text <> h.header)
SELECT file_name, line_no, len(f)::INT AS field_count,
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
FROM b
