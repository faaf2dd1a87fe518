WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
)
SELECT pickup_id, loaded_at,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' ELSE 'not_finite' END AS reason
FROM cur WHERE lat IS NULL OR lon IS NULL OR NOT isfinite(lat) OR NOT isfinite(lon)
