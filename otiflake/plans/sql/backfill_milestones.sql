SELECT m.shipment_id, m.event_type, m.event_time, m.ingested_at, m.event_city, m.event_country
FROM (
SELECT shipment_id, 'PICKED_UP' AS event_type, actual_ship_at + to_hours(CAST(0 AS BIGINT)) AS event_time, origin_city AS event_city, origin_country AS event_country, actual_ship_at + to_hours(CAST(0 AS BIGINT)) + to_minutes(5) AS ingested_at FROM (SELECT * FROM f_shipments WHERE actual_ship_at IS NOT NULL)
UNION ALL
SELECT shipment_id, 'IN_TRANSIT' AS event_type, actual_ship_at + to_hours(CAST(4 AS BIGINT)) AS event_time, origin_city AS event_city, origin_country AS event_country, actual_ship_at + to_hours(CAST(4 AS BIGINT)) + to_minutes(5) AS ingested_at FROM (SELECT * FROM f_shipments WHERE actual_ship_at IS NOT NULL)
UNION ALL
SELECT shipment_id, 'AT_HUB' AS event_type, actual_ship_at + to_hours(CAST(12 AS BIGINT)) AS event_time, 'Distribution Hub' AS event_city, dest_country AS event_country, actual_ship_at + to_hours(CAST(12 AS BIGINT)) + to_minutes(5) AS ingested_at FROM (SELECT * FROM f_shipments WHERE actual_ship_at IS NOT NULL)
UNION ALL
SELECT shipment_id, 'OUT_FOR_DELIVERY' AS event_type, actual_ship_at + to_hours(CAST(24 AS BIGINT)) AS event_time, dest_city AS event_city, dest_country AS event_country, actual_ship_at + to_hours(CAST(24 AS BIGINT)) + to_minutes(5) AS ingested_at FROM (SELECT * FROM f_shipments WHERE actual_ship_at IS NOT NULL)
UNION ALL
SELECT shipment_id, 'DELIVERED' AS event_type, actual_ship_at + to_hours(CAST(28 + CASE WHEN shipment_id % 100 >= 95 THEN 48 WHEN shipment_id % 100 >= 85 THEN 24 ELSE 0 END AS BIGINT)) AS event_time, dest_city AS event_city, dest_country AS event_country, actual_ship_at + to_hours(CAST(28 + CASE WHEN shipment_id % 100 >= 95 THEN 48 WHEN shipment_id % 100 >= 85 THEN 24 ELSE 0 END AS BIGINT)) + to_minutes(0) AS ingested_at FROM (SELECT * FROM f_shipments WHERE actual_ship_at IS NOT NULL)
) m
WHERE NOT EXISTS (SELECT 1 FROM f_events e WHERE e.shipment_id = m.shipment_id AND e.event_type = m.event_type)
