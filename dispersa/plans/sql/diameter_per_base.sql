WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
),
pairs AS (
  SELECT a.base_code AS g, a.id AS id_a, b.id AS id_b, sqrt((a.v[1] - b.v[1]) * (a.v[1] - b.v[1]) + (a.v[2] - b.v[2]) * (a.v[2] - b.v[2])) AS d
  FROM pts a JOIN pts b ON a.base_code IS NOT DISTINCT FROM b.base_code AND a.id < b.id
),
best AS (SELECT DISTINCT ON (g) g, d, id_a, id_b FROM pairs ORDER BY g, d DESC, id_a, id_b),
groups AS (SELECT DISTINCT base_code FROM pts)
SELECT groups.base_code, coalesce(best.d, 0.0) AS diameter, best.id_a, best.id_b
FROM groups LEFT JOIN best ON best.g IS NOT DISTINCT FROM groups.base_code
