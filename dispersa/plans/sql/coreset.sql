WITH RECURSIVE cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
),
gp AS (SELECT CAST((row_number() OVER (ORDER BY id) - 1) % 4 AS INTEGER) AS g, id, v FROM pts),
t(g, n, ids) AS (
  SELECT g, 1, [min(id)] FROM gp GROUP BY g
  UNION ALL
  SELECT g, n + 1, list_append(ids, (
    SELECT a.id FROM gp a, gp c
    WHERE a.g IS NOT DISTINCT FROM t.g AND c.g IS NOT DISTINCT FROM t.g
      AND list_contains(t.ids, c.id) AND NOT list_contains(t.ids, a.id)
    GROUP BY a.id ORDER BY min(sqrt((a.v[1] - c.v[1]) * (a.v[1] - c.v[1]) + (a.v[2] - c.v[2]) * (a.v[2] - c.v[2]))) DESC, a.id LIMIT 1))
  FROM t WHERE n < 5 AND n < (SELECT count(*) FROM gp s WHERE s.g IS NOT DISTINCT FROM t.g)
),
ranked AS (
  SELECT t.g, CAST(r AS INTEGER) AS rank, t.ids[r] AS point_id, t.ids AS ids
  FROM (SELECT g, max(n) AS n FROM t GROUP BY g) m
  JOIN t ON t.g IS NOT DISTINCT FROM m.g AND t.n = m.n, range(1, m.n + 1) AS rr(r)
)
SELECT ranked.g AS bucket, rank, point_id, (SELECT v FROM pts WHERE pts.id = ranked.point_id) AS v FROM ranked
