SELECT e.shipment_id, e.event_type, e.event_time, e.event_date,
       CAST(year(e.event_date) AS INTEGER) AS year, CAST(month(e.event_date) AS INTEGER) AS month,
       CAST(isodow(e.event_date) AS INTEGER) AS day_of_week, CAST(hour(e.event_time) AS INTEGER) AS event_hour,
       e.event_city, e.event_country, s.shipment_created_at, s.actual_ship_at,
       c.carrier_name, w.warehouse_name, s.origin_city || ' → ' || s.dest_city AS lane_name,
       CAST(trunc(date_diff('second', s.actual_ship_at, e.event_time) / 3600.0) AS BIGINT) AS hours_since_ship
FROM f_events e JOIN f_shipments s USING (shipment_id)
LEFT JOIN d_carriers c ON c.carrier_code = s.carrier_code
LEFT JOIN d_warehouses w ON w.warehouse_code = s.warehouse_code
WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
