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
),
words AS (
  SELECT doc_id, sub_line, file_path,
         unnest(CASE WHEN text = '' THEN ['']
                     WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM docs
),
wc AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT CASE WHEN count(*) > 0 THEN (sum((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))) // count(*))::BIGINT END AS average_word_length,
       CASE WHEN count(*) > 0 THEN sum((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g'))))::DOUBLE / count(*) END AS average_exact
FROM wc
