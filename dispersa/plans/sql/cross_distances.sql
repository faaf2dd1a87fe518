WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
),
dep AS (SELECT center_id, v FROM center_sets WHERE center_set = 'depots')
SELECT p.id AS point_id, c.center_id, sqrt((p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2])) AS distance FROM pts p CROSS JOIN dep c
