SELECT event_type, count(*)::BIGINT AS n FROM events
WHERE event_type IS NOT NULL GROUP BY event_type ORDER BY event_type
