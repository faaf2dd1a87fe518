WITH parts AS (
  SELECT regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS p
  FROM documents WHERE text IS NOT NULL
),
docs AS (SELECT unnest(p) AS text FROM parts),
words AS (
  SELECT unnest(CASE WHEN text = '' THEN ['']
                     WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM docs
)
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word
