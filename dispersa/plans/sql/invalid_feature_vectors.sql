WITH fv AS (SELECT DISTINCT vec_id, collection, v FROM feature_vectors),
fl AS (SELECT *, len(v) AS l FROM fv),
usual AS (
  SELECT collection, arg_min(l, (-cnt, l)) AS ul FROM (
    SELECT collection, l, count(*) AS cnt FROM fl WHERE v IS NOT NULL GROUP BY ALL) GROUP BY collection
),
fr AS (
  SELECT fl.*, CASE WHEN v IS NULL THEN 'null'
                    WHEN len(list_filter(v, lambda x: x IS NULL)) > 0 THEN 'null_element'
                    WHEN len(list_filter(v, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite'
                    WHEN l <> ul THEN 'wrong_length' END AS reason
  FROM fl LEFT JOIN usual USING (collection)
)
SELECT vec_id, collection, reason FROM fr WHERE reason IS NOT NULL
