-- Loaded facts and dimensions, restated in plain SQL over the staging and
-- master tables (one view per table, named as the table).  Each load keeps,
-- per business key, the row of the latest applicable drop; rows of one drop
-- that tie on the key resolve to the greatest values, NULL lowest.
WITH
f_orders AS (
  SELECT order_id, customer_code, service_level_code, order_created_at, order_status,
         CAST(order_created_at AS DATE) AS created_date
  FROM (
    SELECT o.*, row_number() OVER (
      PARTITION BY order_id
      ORDER BY run_date DESC, customer_code DESC NULLS LAST, service_level_code DESC NULLS LAST,
               order_created_at DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM stg_orders o
    WHERE customer_code IS NOT NULL
      AND service_level_code IN (SELECT service_level_code FROM service_level_master)
  ) WHERE rn = 1
),
f_order_lines AS (
  SELECT order_id, line_number, sku, ordered_qty, line_status, order_line_created_at,
         CAST(order_line_created_at AS DATE) AS created_date
  FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY order_id, line_number
      ORDER BY run_date DESC, sku DESC NULLS LAST, ordered_qty DESC NULLS LAST,
               line_status DESC NULLS LAST, order_line_created_at DESC NULLS LAST) AS rn
    FROM stg_order_lines l WHERE sku IS NOT NULL
  ) WHERE rn = 1
),
line_first AS (
  SELECT order_id, line_number, min(run_date) AS line_first_run
  FROM stg_order_lines WHERE sku IS NOT NULL GROUP BY order_id, line_number
),
f_promises AS (
  SELECT order_id, line_number, promised_ship_date, promised_delivery_date, promise_updated_at
  FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY p.order_id, p.line_number
      ORDER BY p.run_date DESC, p.promised_ship_date DESC NULLS LAST,
               p.promised_delivery_date DESC NULLS LAST, p.promise_updated_at DESC NULLS LAST) AS rn
    FROM stg_promises p JOIN line_first f USING (order_id, line_number)
    WHERE p.run_date >= f.line_first_run
  ) WHERE rn = 1
),
f_shipments AS (
  SELECT shipment_id, carrier_code, warehouse_code, origin_country, origin_city, dest_country, dest_city,
         shipment_created_at, actual_ship_at, CAST(shipment_created_at AS DATE) AS created_date
  FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY shipment_id
      ORDER BY run_date DESC, carrier_code DESC NULLS LAST, warehouse_code DESC NULLS LAST,
               origin_country DESC NULLS LAST, origin_city DESC NULLS LAST, dest_country DESC NULLS LAST,
               dest_city DESC NULLS LAST, shipment_created_at DESC NULLS LAST, actual_ship_at DESC NULLS LAST) AS rn
    FROM stg_shipments s
  ) WHERE rn = 1
),
f_shipment_lines AS (
  SELECT shipment_id, order_id, line_number, shipped_qty
  FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY s.shipment_id, s.order_id, s.line_number
      ORDER BY s.run_date DESC, s.shipped_qty DESC NULLS LAST) AS rn
    FROM stg_shipment_lines s JOIN line_first f USING (order_id, line_number)
    WHERE s.run_date >= f.line_first_run
  ) WHERE rn = 1
),
ev_window AS (
  SELECT e.*,
         CAST(event_time AS DATE) >= run_date - 2 AND CAST(event_time AS DATE) <= run_date AS in_window
  FROM stg_tracking_events e
),
ev_first AS (
  SELECT shipment_id, event_type, event_time, min(run_date) AS first_run
  FROM ev_window WHERE in_window GROUP BY shipment_id, event_type, event_time
),
f_events AS (
  SELECT w.shipment_id, w.event_type, w.event_time, w.event_city, w.event_country, w.ingested_at,
         CAST(w.event_time AS DATE) AS event_date
  FROM ev_window w JOIN ev_first f
    ON w.shipment_id = f.shipment_id AND w.event_type = f.event_type AND w.event_time = f.event_time
  WHERE w.in_window AND w.run_date = f.first_run
),
d_carriers AS (
  SELECT coalesce(m.carrier_code, s.carrier_code) AS carrier_code,
         CASE WHEN s.carrier_code IS NOT NULL THEN s.carrier_code ELSE m.carrier_name END AS carrier_name,
         m.carrier_type
  FROM carrier_master m FULL JOIN (SELECT DISTINCT carrier_code FROM stg_shipments) s USING (carrier_code)
),
d_warehouses AS (
  SELECT coalesce(m.warehouse_code, s.warehouse_code) AS warehouse_code,
         CASE WHEN s.warehouse_code IS NOT NULL THEN s.warehouse_code ELSE m.warehouse_name END AS warehouse_name,
         m.country, m.region, m.city
  FROM warehouse_master m FULL JOIN (SELECT DISTINCT warehouse_code FROM stg_shipments) s USING (warehouse_code)
),
d_customers AS (
  SELECT coalesce(m.customer_code, s.customer_code) AS customer_code,
         CASE WHEN s.customer_code IS NOT NULL THEN s.customer_code ELSE m.customer_name END AS customer_name,
         m.customer_segment, m.country, m.region
  FROM customer_master m
  FULL JOIN (SELECT DISTINCT customer_code FROM stg_orders WHERE customer_code IS NOT NULL) s USING (customer_code)
),
d_products AS (
  SELECT coalesce(m.sku, s.sku) AS sku,
         CASE WHEN s.sku IS NOT NULL THEN s.sku ELSE m.product_name END AS product_name,
         m.product_category, m.uom
  FROM product_master m
  FULL JOIN (SELECT DISTINCT sku FROM stg_order_lines WHERE sku IS NOT NULL) s USING (sku)
),
staged_lanes AS (
  SELECT origin_country, origin_city, dest_country, dest_city, origin_region, dest_region, distance_km
  FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY origin_country, origin_city, dest_country, dest_city
      ORDER BY run_date DESC, shipment_id DESC, origin_region DESC NULLS LAST,
               dest_region DESC NULLS LAST, distance_km DESC NULLS LAST) AS rn
    FROM stg_shipments s
  ) WHERE rn = 1
),
first_delivery AS (
  SELECT shipment_id, min(event_time) AS delivered_at
  FROM f_events WHERE event_type = 'DELIVERED' GROUP BY shipment_id
),
line_fulfilment AS (
  SELECT sl.order_id, sl.line_number, min(fd.delivered_at) AS actual_delivery_at,
         CAST(sum(sl.shipped_qty) AS BIGINT) AS total_shipped_qty
  FROM f_shipment_lines sl LEFT JOIN first_delivery fd USING (shipment_id)
  GROUP BY sl.order_id, sl.line_number
),
status AS (
  SELECT l.order_id, l.line_number, l.ordered_qty, lf.total_shipped_qty, lf.actual_delivery_at,
         p.promised_delivery_date, p.promised_ship_date,
         CASE WHEN CAST(lf.actual_delivery_at AS DATE) <= p.promised_delivery_date THEN 1 ELSE 0 END AS is_on_time,
         CASE WHEN lf.total_shipped_qty >= l.ordered_qty THEN 1 ELSE 0 END AS is_in_full
  FROM f_order_lines l
  LEFT JOIN line_fulfilment lf USING (order_id, line_number)
  LEFT JOIN f_promises p USING (order_id, line_number)
),
ols AS (
  SELECT *, is_on_time * is_in_full AS is_otif FROM status
),
rows_ AS (
  SELECT o.*, s.shipment_id, sl.shipped_qty, s.shipment_created_at, s.actual_ship_at, s.carrier_code,
         s.warehouse_code, s.origin_country, s.origin_city, s.dest_country, s.dest_city,
         date_diff('day', o.promised_delivery_date, CAST(o.actual_delivery_at AS DATE)) AS days_late,
         date_diff('day', o.promised_ship_date, CAST(s.actual_ship_at AS DATE)) AS ship_days_late,
         date_diff('day', CAST(s.actual_ship_at AS DATE), CAST(o.actual_delivery_at AS DATE)) AS transit_days
  FROM ols o
  LEFT JOIN (f_shipment_lines sl JOIN f_shipments s USING (shipment_id)) USING (order_id, line_number)
),
labels AS (
  SELECT *,
    CASE WHEN actual_delivery_at IS NULL THEN 'Not Delivered'
         WHEN is_otif = 1 THEN 'OTIF'
         WHEN is_on_time = 1 THEN 'On Time - Short Ship'
         WHEN is_in_full = 1 THEN 'Late - Full'
         ELSE 'Late - Short Ship' END AS delivery_status,
    CASE WHEN actual_delivery_at IS NULL THEN 'Pending'
         WHEN days_late <= 0 THEN 'On Time'
         WHEN days_late = 1 THEN '1 Day Late'
         WHEN days_late <= 3 THEN '2-3 Days Late'
         ELSE '4+ Days Late' END AS lateness_bucket
  FROM rows_
)
