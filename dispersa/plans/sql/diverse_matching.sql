WITH cur AS (
  SELECT DISTINCT ON (pickup_id) * FROM pickups ORDER BY pickup_id, loaded_at DESC
),
pts AS (
  SELECT pickup_id AS id, [lat, lon] AS v, base_code FROM cur WHERE isfinite(lat) AND isfinite(lon)
),
p1 AS (SELECT (SELECT [a.id, b.id] FROM pts a JOIN pts b ON a.id < b.id
    WHERE NOT list_contains([]::BIGINT[], a.id) AND NOT list_contains([]::BIGINT[], b.id)
    ORDER BY sqrt((a.v[1] - b.v[1]) * (a.v[1] - b.v[1]) + (a.v[2] - b.v[2]) * (a.v[2] - b.v[2])) DESC, a.id, b.id LIMIT 1) AS ids),
p2 AS (SELECT list_concat(p1.ids, (SELECT [a.id, b.id] FROM pts a JOIN pts b ON a.id < b.id
    WHERE NOT list_contains(p1.ids, a.id) AND NOT list_contains(p1.ids, b.id)
    ORDER BY sqrt((a.v[1] - b.v[1]) * (a.v[1] - b.v[1]) + (a.v[2] - b.v[2]) * (a.v[2] - b.v[2])) DESC, a.id, b.id LIMIT 1)) AS ids FROM p1),
p3 AS (SELECT list_append(p2.ids, (SELECT min(id) FROM pts WHERE NOT list_contains(p2.ids, pts.id))) AS ids FROM p2)
SELECT CAST(r AS INTEGER) AS rank, p3.ids[r] AS point_id FROM p3, range(1, 6) rr(r)
