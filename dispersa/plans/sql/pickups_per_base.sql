WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
)
SELECT base_code, count(*)::BIGINT AS n FROM pts GROUP BY base_code ORDER BY base_code
