, o AS (
  SELECT *, order_id IS NOT NULL AND customer_code IS NOT NULL AND order_created_at IS NOT NULL AND order_status IS NOT NULL
    AND length(customer_code) <= 20 AND length(service_level_code) <= 20 AND length(order_status) <= 30
    AND service_level_code IN (SELECT service_level_code FROM service_level_master) IS TRUE AS ok
  FROM stg_orders
),
l AS (
  SELECT *, (order_id IS NOT NULL AND line_number IS NOT NULL AND length(sku) <= 30 AND ordered_qty IS NOT NULL
    AND length(line_status) <= 30 AND order_line_created_at IS NOT NULL) IS TRUE AS ok
  FROM stg_order_lines
),
p AS (
  SELECT *, order_id IS NOT NULL AND line_number IS NOT NULL AND promised_ship_date IS NOT NULL
    AND promised_delivery_date IS NOT NULL AND promise_updated_at IS NOT NULL AS ok
  FROM stg_promises
),
s AS (
  SELECT *, (shipment_id IS NOT NULL AND length(carrier_code) <= 20 AND length(warehouse_code) <= 20 AND length(origin_country) <= 60
    AND length(origin_city) <= 80 AND length(dest_country) <= 60 AND length(dest_city) <= 80 AND shipment_created_at IS NOT NULL
    AND coalesce(length(origin_region), 0) <= 60 AND coalesce(length(dest_region), 0) <= 60) IS TRUE AS ok
  FROM stg_shipments
),
sl AS (
  SELECT *, shipment_id IS NOT NULL AND order_id IS NOT NULL AND line_number IS NOT NULL AND shipped_qty IS NOT NULL AS ok
  FROM stg_shipment_lines
),
e AS (
  SELECT *, (shipment_id IS NOT NULL AND length(event_type) <= 40 AND event_time IS NOT NULL AND ingested_at IS NOT NULL
    AND coalesce(length(event_city), 0) <= 80 AND coalesce(length(event_country), 0) <= 60) IS TRUE AS ok
  FROM stg_tracking_events
  WHERE (CAST(event_time AS DATE) BETWEEN run_date - 2 AND run_date) IS NOT FALSE
),
o_in AS (SELECT order_id, min(run_date) AS order_day FROM o WHERE ok GROUP BY order_id),
s_in AS (SELECT shipment_id, min(run_date) AS shipment_day FROM s WHERE ok GROUP BY shipment_id),
l_in AS (
  SELECT order_id, line_number, greatest(min(run_date), min(order_day)) AS line_day
  FROM l JOIN o_in USING (order_id) WHERE ok GROUP BY order_id, line_number
),
judged AS (
  SELECT run_date, 'stg_orders' AS table_name, ok, run_date AS ready FROM o
  UNION ALL SELECT run_date, 'stg_order_lines', ok, order_day FROM l LEFT JOIN o_in USING (order_id)
  UNION ALL SELECT run_date, 'stg_promises', ok, line_day FROM p LEFT JOIN l_in USING (order_id, line_number)
  UNION ALL SELECT run_date, 'stg_shipments', ok, run_date FROM s
  UNION ALL SELECT run_date, 'stg_shipment_lines', ok,
    CASE WHEN line_day IS NOT NULL AND shipment_day IS NOT NULL THEN greatest(line_day, shipment_day) END
    FROM sl LEFT JOIN l_in USING (order_id, line_number) LEFT JOIN s_in USING (shipment_id)
  UNION ALL SELECT run_date, 'stg_tracking_events', ok, shipment_day FROM e LEFT JOIN s_in USING (shipment_id)
)
SELECT run_date, table_name, CASE WHEN ok THEN 'missing_parent' ELSE 'invalid' END AS reason,
       CASE WHEN ok THEN ready END AS release_date, count(*) AS quarantined_rows
FROM judged WHERE NOT ok OR ready IS NULL OR ready > run_date GROUP BY ALL
