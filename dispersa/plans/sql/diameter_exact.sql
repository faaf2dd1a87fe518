WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
),
best AS (
  SELECT a.id AS id_a, b.id AS id_b, sqrt((a.v[1] - b.v[1]) * (a.v[1] - b.v[1]) + (a.v[2] - b.v[2]) * (a.v[2] - b.v[2])) AS d FROM pts a JOIN pts b ON a.id < b.id
  ORDER BY d DESC, id_a, id_b LIMIT 1
)
SELECT coalesce((SELECT d FROM best), 0.0) AS diameter, (SELECT id_a FROM best) AS id_a, (SELECT id_b FROM best) AS id_b
