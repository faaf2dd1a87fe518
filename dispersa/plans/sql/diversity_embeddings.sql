WITH RECURSIVE e AS (SELECT DISTINCT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
el AS (SELECT *, len(v) AS l FROM e),
usual AS (SELECT arg_min(l, (-cnt, l)) AS ul FROM (SELECT l, count(*) AS cnt FROM el WHERE v IS NOT NULL GROUP BY l)),
pts AS (
  SELECT vec_id AS id, v FROM el, usual
  WHERE v IS NOT NULL AND l = ul AND len(list_filter(v, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
gp AS (SELECT CAST((row_number() OVER (ORDER BY id) - 1) % 4 AS INTEGER) AS g, id, v FROM pts),
t(g, n, ids) AS (
  SELECT g, 1, [min(id)] FROM gp GROUP BY g
  UNION ALL
  SELECT g, n + 1, list_append(ids, (
    SELECT a.id FROM gp a, gp c
    WHERE a.g IS NOT DISTINCT FROM t.g AND c.g IS NOT DISTINCT FROM t.g
      AND list_contains(t.ids, c.id) AND NOT list_contains(t.ids, a.id)
    GROUP BY a.id ORDER BY min(list_distance(a.v, c.v)) DESC, a.id LIMIT 1))
  FROM t WHERE n < 5 AND n < (SELECT count(*) FROM gp s WHERE s.g IS NOT DISTINCT FROM t.g)
),
ranked AS (
  SELECT t.g, CAST(r AS INTEGER) AS rank, t.ids[r] AS point_id, t.ids AS ids
  FROM (SELECT g, max(n) AS n FROM t GROUP BY g) m
  JOIN t ON t.g IS NOT DISTINCT FROM m.g AND t.n = m.n, range(1, m.n + 1) AS rr(r)
),
mp AS (SELECT 0 AS g, p.id, p.v FROM pts p WHERE p.id IN (SELECT point_id FROM ranked)),
m(g, n, ids) AS (
  SELECT g, 0, []::BIGINT[] FROM (SELECT DISTINCT g FROM mp)
  UNION ALL
  SELECT g, n + 2, list_concat(ids, (
    SELECT [a.id, b.id] FROM mp a JOIN mp b ON a.id < b.id
    WHERE a.g IS NOT DISTINCT FROM m.g AND b.g IS NOT DISTINCT FROM m.g
      AND NOT list_contains(m.ids, a.id) AND NOT list_contains(m.ids, b.id)
    ORDER BY list_distance(a.v, b.v) DESC, a.id, b.id LIMIT 1))
  FROM m WHERE n + 2 <= 5 AND n + 2 <= (SELECT count(*) FROM mp s WHERE s.g IS NOT DISTINCT FROM m.g)
),
mlast AS (SELECT g, arg_max(ids, n) AS ids FROM m GROUP BY g),
mcnt AS (SELECT g, count(*) AS cnt FROM mp GROUP BY g),
mfin AS (
  SELECT c.g, CASE WHEN c.cnt <= 5 THEN (SELECT list(id ORDER BY id) FROM mp s WHERE s.g IS NOT DISTINCT FROM c.g)
                   WHEN 5 % 2 = 1 THEN list_append(l.ids, (SELECT min(id) FROM mp s
                        WHERE s.g IS NOT DISTINCT FROM c.g AND NOT list_contains(l.ids, s.id)))
                   ELSE l.ids END AS ids
  FROM mcnt c JOIN mlast l ON l.g IS NOT DISTINCT FROM c.g
),
msel AS (
  SELECT mfin.g, CAST(r AS INTEGER) AS rank, mfin.ids[r] AS point_id FROM mfin, range(1, len(mfin.ids) + 1) rr(r)
)
SELECT rank, point_id, (SELECT avg(list_distance(a.v, b.v)) FROM mp a JOIN mp b ON a.id < b.id
   WHERE a.g IS NOT DISTINCT FROM msel.g AND b.g IS NOT DISTINCT FROM msel.g
     AND a.id IN (SELECT point_id FROM msel s WHERE s.g IS NOT DISTINCT FROM msel.g)
     AND b.id IN (SELECT point_id FROM msel s WHERE s.g IS NOT DISTINCT FROM msel.g)) AS avg_distance FROM msel
