WITH ll AS (
  SELECT DISTINCT line_id, line, file_path, loaded_at FROM label_lines
),
f AS (
  SELECT line_id, line, file_path, loaded_at,
         CASE WHEN regexp_replace(line, '\r$', '') = '' THEN ['']
              WHEN rtrim(regexp_replace(line, '\r$', ''), ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(regexp_replace(line, '\r$', ''), ' '), ' ') END AS fl
  FROM ll
),
parsed AS (
  SELECT line_id, line, file_path, loaded_at,
         CASE WHEN len(fl) >= 2 AND regexp_full_match(fl[1], '[+-]?[0-9]+') THEN TRY_CAST(fl[1] AS BIGINT) END AS item_id,
         CASE WHEN len(fl) >= 2 THEN fl[2] END AS class,
         len(fl) AS nf
  FROM f
),
judged AS (
  SELECT *, CASE WHEN nf < 2 THEN 'too_few_fields' WHEN item_id IS NULL THEN 'bad_id' END AS reason FROM parsed
),
items AS (SELECT line_id, item_id, class, file_path, loaded_at FROM judged WHERE reason IS NULL)
SELECT class, count(*)::BIGINT AS n FROM items GROUP BY class ORDER BY class
