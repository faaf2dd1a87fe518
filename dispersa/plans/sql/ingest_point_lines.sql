WITH pl AS (SELECT DISTINCT line_id, file_path, line FROM pickup_lines),
pb AS (
  SELECT line_id, file_path, line, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body FROM pl
),
pf AS (
  SELECT *, list_transform(string_split(body, ','), lambda x: trim(x, ' ')) AS fl FROM pb
),
pe AS (
  SELECT *, len(fl)::INTEGER AS dim,
    CASE WHEN trim(body, ' ') = '' THEN 'empty'
         WHEN len(list_filter(fl, lambda x: lower(x) IN ('nan', 'infinity', '+infinity', '-infinity')
              OR (regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND NOT isfinite(TRY_CAST(x AS DOUBLE))))) > 0 THEN 'not_finite'
         WHEN len(list_filter(fl, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0 THEN 'not_numeric'
    END AS early
  FROM pf
),
filedim AS (
  SELECT file_path, arg_min(dim, (-cnt, dim)) AS usual FROM (
    SELECT file_path, dim, count(*) AS cnt FROM pe WHERE early IS NULL GROUP BY ALL) GROUP BY file_path
),
pr AS (
  SELECT pe.*, coalesce(early, CASE WHEN dim <> usual THEN 'ragged' END) AS reason,
         list_transform(fl, lambda x: CAST(x AS DOUBLE)) AS v
  FROM pe LEFT JOIN filedim USING (file_path)
)
SELECT line_id AS point_id, file_path, dim, v FROM pr WHERE reason IS NULL
