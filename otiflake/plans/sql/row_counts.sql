SELECT 'stg_orders' AS table_name, (SELECT count(*) FROM stg_orders) AS row_count
UNION ALL SELECT 'stg_order_lines', (SELECT count(*) FROM stg_order_lines)
UNION ALL SELECT 'stg_promises', (SELECT count(*) FROM stg_promises)
UNION ALL SELECT 'stg_shipments', (SELECT count(*) FROM stg_shipments)
UNION ALL SELECT 'stg_shipment_lines', (SELECT count(*) FROM stg_shipment_lines)
UNION ALL SELECT 'stg_tracking_events', (SELECT count(*) FROM stg_tracking_events)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM f_orders)
UNION ALL SELECT 'fact_order_lines', (SELECT count(*) FROM f_order_lines)
UNION ALL SELECT 'fact_promises', (SELECT count(*) FROM f_promises)
UNION ALL SELECT 'fact_shipments', (SELECT count(*) FROM f_shipments)
UNION ALL SELECT 'fact_shipment_lines', (SELECT count(*) FROM f_shipment_lines)
UNION ALL SELECT 'fact_tracking_events', (SELECT count(*) FROM f_events)
