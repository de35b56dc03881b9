SELECT event_type, count(*) AS event_count FROM f_events GROUP BY event_type ORDER BY event_type
