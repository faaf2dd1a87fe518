WITH lines AS (
  SELECT DISTINCT line_id, file_path, text FROM text_lines WHERE text IS NOT NULL
),
parts AS (
  SELECT line_id, file_path,
         regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS p
  FROM lines
),
docs AS (
  SELECT line_id AS doc_id, file_path, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS sub_line,
         unnest(p) AS text
  FROM parts
)
SELECT count(*)::BIGINT AS documents FROM docs
