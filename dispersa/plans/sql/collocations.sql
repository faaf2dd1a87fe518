WITH lines AS (
  SELECT DISTINCT line_id, file_path, text FROM text_lines WHERE text IS NOT NULL
),
parts AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS p FROM lines
),
docs AS (SELECT unnest(p) AS text FROM parts),
cut AS (
  SELECT CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS w
  FROM docs
),
pairs AS (SELECT w[i] AS word, w[i + 1] AS next_word FROM cut, LATERAL (SELECT unnest(range(1, len(w))) AS i)),
counts AS (SELECT word, next_word, count(*)::BIGINT AS n FROM pairs GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER (PARTITION BY word)::BIGINT AS n_word, sum(n) OVER (PARTITION BY next_word)::BIGINT AS n_next FROM counts)
SELECT word, next_word, n, n_word, n_next,
       n * ln(n * (SELECT sum(n) FROM counts)::DOUBLE / (n_word::DOUBLE * n_next)) AS weight
FROM sums
