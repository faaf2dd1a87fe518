SELECT DISTINCT ON (pickup_id) pickup_id, pickup_ts, loaded_at, base_code, lat, lon
FROM pickups ORDER BY pickup_id, loaded_at DESC
