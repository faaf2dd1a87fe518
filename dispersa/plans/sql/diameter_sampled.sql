WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
),
samp AS (SELECT id, v FROM pts ORDER BY md5(concat('1234004:', CAST(id AS VARCHAR))), id LIMIT 5)
SELECT coalesce(max(sqrt((a.v[1] - b.v[1]) * (a.v[1] - b.v[1]) + (a.v[2] - b.v[2]) * (a.v[2] - b.v[2]))), 0.0) AS diameter FROM samp a CROSS JOIN pts b
