WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
)
SELECT count(*)::BIGINT AS n_points, count(DISTINCT [v[1] + 0.0, v[2] + 0.0])::BIGINT AS n_distinct,
       (count(*) * (count(*) - 1) // 2)::BIGINT AS n_pairs
FROM pts
