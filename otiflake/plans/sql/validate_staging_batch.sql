SELECT table_name, rule, violations FROM (
SELECT 'stg_orders' AS table_name, 'not_null_order_id' AS rule, count(*) AS violations FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_id IS NULL
UNION ALL
SELECT 'stg_orders' AS table_name, 'not_null_customer_code' AS rule, count(*) AS violations FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND customer_code IS NULL
UNION ALL
SELECT 'stg_orders', 'too_long_customer_code', count(*) FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(customer_code) > 20
UNION ALL
SELECT 'stg_orders' AS table_name, 'not_null_service_level_code' AS rule, count(*) AS violations FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND service_level_code IS NULL
UNION ALL
SELECT 'stg_orders', 'too_long_service_level_code', count(*) FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(service_level_code) > 20
UNION ALL
SELECT 'stg_orders' AS table_name, 'not_null_order_created_at' AS rule, count(*) AS violations FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_created_at IS NULL
UNION ALL
SELECT 'stg_orders' AS table_name, 'not_null_order_status' AS rule, count(*) AS violations FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_status IS NULL
UNION ALL
SELECT 'stg_orders', 'too_long_order_status', count(*) FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(order_status) > 30
UNION ALL
SELECT 'stg_orders', 'duplicate_key', count(*) FROM (SELECT count(*) OVER (PARTITION BY order_id) AS n FROM stg_orders WHERE run_date = (SELECT max(run_date) FROM stg_orders)) WHERE n > 1
UNION ALL
SELECT 'stg_order_lines' AS table_name, 'not_null_order_id' AS rule, count(*) AS violations FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_id IS NULL
UNION ALL
SELECT 'stg_order_lines' AS table_name, 'not_null_line_number' AS rule, count(*) AS violations FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND line_number IS NULL
UNION ALL
SELECT 'stg_order_lines' AS table_name, 'not_null_sku' AS rule, count(*) AS violations FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND sku IS NULL
UNION ALL
SELECT 'stg_order_lines', 'too_long_sku', count(*) FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(sku) > 30
UNION ALL
SELECT 'stg_order_lines' AS table_name, 'not_null_ordered_qty' AS rule, count(*) AS violations FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND ordered_qty IS NULL
UNION ALL
SELECT 'stg_order_lines' AS table_name, 'not_null_line_status' AS rule, count(*) AS violations FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND line_status IS NULL
UNION ALL
SELECT 'stg_order_lines', 'too_long_line_status', count(*) FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(line_status) > 30
UNION ALL
SELECT 'stg_order_lines' AS table_name, 'not_null_order_line_created_at' AS rule, count(*) AS violations FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_line_created_at IS NULL
UNION ALL
SELECT 'stg_order_lines', 'duplicate_key', count(*) FROM (SELECT count(*) OVER (PARTITION BY order_id, line_number) AS n FROM stg_order_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders)) WHERE n > 1
UNION ALL
SELECT 'stg_promises' AS table_name, 'not_null_order_id' AS rule, count(*) AS violations FROM stg_promises WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_id IS NULL
UNION ALL
SELECT 'stg_promises' AS table_name, 'not_null_line_number' AS rule, count(*) AS violations FROM stg_promises WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND line_number IS NULL
UNION ALL
SELECT 'stg_promises' AS table_name, 'not_null_promised_ship_date' AS rule, count(*) AS violations FROM stg_promises WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND promised_ship_date IS NULL
UNION ALL
SELECT 'stg_promises' AS table_name, 'not_null_promised_delivery_date' AS rule, count(*) AS violations FROM stg_promises WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND promised_delivery_date IS NULL
UNION ALL
SELECT 'stg_promises' AS table_name, 'not_null_promise_updated_at' AS rule, count(*) AS violations FROM stg_promises WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND promise_updated_at IS NULL
UNION ALL
SELECT 'stg_promises', 'duplicate_key', count(*) FROM (SELECT count(*) OVER (PARTITION BY order_id, line_number) AS n FROM stg_promises WHERE run_date = (SELECT max(run_date) FROM stg_orders)) WHERE n > 1
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_shipment_id' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND shipment_id IS NULL
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_carrier_code' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND carrier_code IS NULL
UNION ALL
SELECT 'stg_shipments', 'too_long_carrier_code', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(carrier_code) > 20
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_warehouse_code' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND warehouse_code IS NULL
UNION ALL
SELECT 'stg_shipments', 'too_long_warehouse_code', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(warehouse_code) > 20
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_origin_country' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND origin_country IS NULL
UNION ALL
SELECT 'stg_shipments', 'too_long_origin_country', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(origin_country) > 60
UNION ALL
SELECT 'stg_shipments', 'too_long_origin_region', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(origin_region) > 60
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_origin_city' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND origin_city IS NULL
UNION ALL
SELECT 'stg_shipments', 'too_long_origin_city', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(origin_city) > 80
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_dest_country' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND dest_country IS NULL
UNION ALL
SELECT 'stg_shipments', 'too_long_dest_country', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(dest_country) > 60
UNION ALL
SELECT 'stg_shipments', 'too_long_dest_region', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(dest_region) > 60
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_dest_city' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND dest_city IS NULL
UNION ALL
SELECT 'stg_shipments', 'too_long_dest_city', count(*) FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(dest_city) > 80
UNION ALL
SELECT 'stg_shipments' AS table_name, 'not_null_shipment_created_at' AS rule, count(*) AS violations FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND shipment_created_at IS NULL
UNION ALL
SELECT 'stg_shipments', 'duplicate_key', count(*) FROM (SELECT count(*) OVER (PARTITION BY shipment_id) AS n FROM stg_shipments WHERE run_date = (SELECT max(run_date) FROM stg_orders)) WHERE n > 1
UNION ALL
SELECT 'stg_shipment_lines' AS table_name, 'not_null_shipment_id' AS rule, count(*) AS violations FROM stg_shipment_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND shipment_id IS NULL
UNION ALL
SELECT 'stg_shipment_lines' AS table_name, 'not_null_order_id' AS rule, count(*) AS violations FROM stg_shipment_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND order_id IS NULL
UNION ALL
SELECT 'stg_shipment_lines' AS table_name, 'not_null_line_number' AS rule, count(*) AS violations FROM stg_shipment_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND line_number IS NULL
UNION ALL
SELECT 'stg_shipment_lines' AS table_name, 'not_null_shipped_qty' AS rule, count(*) AS violations FROM stg_shipment_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND shipped_qty IS NULL
UNION ALL
SELECT 'stg_shipment_lines', 'duplicate_key', count(*) FROM (SELECT count(*) OVER (PARTITION BY shipment_id, order_id, line_number) AS n FROM stg_shipment_lines WHERE run_date = (SELECT max(run_date) FROM stg_orders)) WHERE n > 1
UNION ALL
SELECT 'stg_tracking_events' AS table_name, 'not_null_shipment_id' AS rule, count(*) AS violations FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND shipment_id IS NULL
UNION ALL
SELECT 'stg_tracking_events' AS table_name, 'not_null_event_type' AS rule, count(*) AS violations FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND event_type IS NULL
UNION ALL
SELECT 'stg_tracking_events', 'too_long_event_type', count(*) FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(event_type) > 40
UNION ALL
SELECT 'stg_tracking_events' AS table_name, 'not_null_event_time' AS rule, count(*) AS violations FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND event_time IS NULL
UNION ALL
SELECT 'stg_tracking_events', 'too_long_event_city', count(*) FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(event_city) > 80
UNION ALL
SELECT 'stg_tracking_events', 'too_long_event_country', count(*) FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND length(event_country) > 60
UNION ALL
SELECT 'stg_tracking_events' AS table_name, 'not_null_ingested_at' AS rule, count(*) AS violations FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders) AND ingested_at IS NULL
UNION ALL
SELECT 'stg_tracking_events', 'duplicate_key', count(*) FROM (SELECT count(*) OVER (PARTITION BY shipment_id, event_type, event_time) AS n FROM stg_tracking_events WHERE run_date = (SELECT max(run_date) FROM stg_orders)) WHERE n > 1
UNION ALL
SELECT 'stg_order_lines', 'orphan_order', count(*) FROM stg_order_lines l
WHERE l.run_date = (SELECT max(run_date) FROM stg_orders) AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = l.order_id AND o.run_date <= (SELECT max(run_date) FROM stg_orders))
UNION ALL
SELECT 'stg_shipment_lines', 'orphan_shipment', count(*) FROM stg_shipment_lines l
WHERE l.run_date = (SELECT max(run_date) FROM stg_orders) AND NOT EXISTS (SELECT 1 FROM stg_shipments s WHERE s.shipment_id = l.shipment_id AND s.run_date <= (SELECT max(run_date) FROM stg_orders))
UNION ALL
SELECT 'stg_tracking_events', 'orphan_shipment', count(*) FROM stg_tracking_events e
WHERE e.run_date = (SELECT max(run_date) FROM stg_orders) AND CAST(e.event_time AS DATE) BETWEEN (SELECT max(run_date) FROM stg_orders) - 2 AND (SELECT max(run_date) FROM stg_orders)
  AND NOT EXISTS (SELECT 1 FROM stg_shipments s WHERE s.shipment_id = e.shipment_id AND s.run_date <= (SELECT max(run_date) FROM stg_orders))
) WHERE violations > 0
