SELECT l.order_id, l.line_number,
       CAST(o.order_created_at AS DATE) + CAST(l.line_number % 2 AS INTEGER) AS promised_ship_date,
       CAST(o.order_created_at AS DATE) + CAST(l.line_number % 2 AS INTEGER)
         + CASE WHEN o.service_level_code = 'EXPRESS' THEN 1 ELSE 3 END AS promised_delivery_date,
       o.order_created_at AS promise_updated_at, l.run_date
FROM (SELECT DISTINCT order_id, line_number, run_date FROM stg_order_lines) l
JOIN (
  SELECT order_id, run_date, order_created_at, service_level_code FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, run_date
                                 ORDER BY order_created_at DESC, service_level_code DESC) AS rn
    FROM stg_orders) WHERE rn = 1
) o ON o.order_id = l.order_id AND o.run_date = l.run_date
