-- The daily OTIF report computed anew from the staged rows up to each drop.
, drop_days AS (
  SELECT run_date AS d FROM stg_order_lines UNION SELECT run_date FROM stg_promises
  UNION SELECT run_date FROM stg_shipment_lines UNION SELECT run_date FROM stg_tracking_events
),
l AS (
  SELECT d, order_id, line_number, ordered_qty FROM (
    SELECT d, s.*, row_number() OVER (PARTITION BY d, order_id, line_number
      ORDER BY run_date DESC, sku DESC NULLS LAST, ordered_qty DESC NULLS LAST) AS rn
    FROM drop_days JOIN stg_order_lines s ON s.run_date <= d WHERE sku IS NOT NULL
  ) WHERE rn = 1
),
p AS (
  SELECT d, order_id, line_number, promised_delivery_date FROM (
    SELECT d, s.*, row_number() OVER (PARTITION BY d, order_id, line_number
      ORDER BY run_date DESC, promised_ship_date DESC NULLS LAST, promised_delivery_date DESC NULLS LAST) AS rn
    FROM drop_days JOIN stg_promises s ON s.run_date <= d JOIN line_first USING (order_id, line_number)
    WHERE s.run_date >= line_first_run
  ) WHERE rn = 1
),
sl AS (
  SELECT d, shipment_id, order_id, line_number, shipped_qty FROM (
    SELECT d, s.*, row_number() OVER (PARTITION BY d, shipment_id, order_id, line_number
      ORDER BY run_date DESC, shipped_qty DESC NULLS LAST) AS rn
    FROM drop_days JOIN stg_shipment_lines s ON s.run_date <= d JOIN line_first USING (order_id, line_number)
    WHERE s.run_date >= line_first_run
  ) WHERE rn = 1
),
fd AS (
  SELECT d, shipment_id, min(event_time) AS delivered_at FROM drop_days JOIN ev_window ON run_date <= d
  WHERE in_window AND event_type = 'DELIVERED' GROUP BY d, shipment_id
),
lf AS (
  SELECT d, order_id, line_number, min(delivered_at) AS delivered_at, sum(shipped_qty) AS shipped
  FROM sl LEFT JOIN fd USING (d, shipment_id) GROUP BY d, order_id, line_number
),
reports AS (
  SELECT d, promised_delivery_date, count(*) AS order_lines,
         count(*) FILTER (CAST(delivered_at AS DATE) <= promised_delivery_date AND shipped >= ordered_qty) AS otif_lines
  FROM l JOIN p USING (d, order_id, line_number) LEFT JOIN lf USING (d, order_id, line_number)
  WHERE promised_delivery_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
  GROUP BY d, promised_delivery_date
),
grid AS (
  SELECT d, promised_delivery_date, coalesce(order_lines, 0) AS order_lines, coalesce(otif_lines, 0) AS otif_lines
  FROM drop_days CROSS JOIN (SELECT DISTINCT promised_delivery_date FROM reports) LEFT JOIN reports USING (d, promised_delivery_date)
),
compared AS (
  SELECT *, order_lines - coalesce(lag(order_lines) OVER w, 0) AS order_lines_change,
         otif_lines - coalesce(lag(otif_lines) OVER w, 0) AS otif_lines_change
  FROM grid WINDOW w AS (PARTITION BY promised_delivery_date ORDER BY d)
)
SELECT d AS run_date, promised_delivery_date, order_lines, otif_lines, order_lines_change, otif_lines_change
FROM compared WHERE order_lines_change <> 0 OR otif_lines_change <> 0
