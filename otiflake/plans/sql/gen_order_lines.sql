SELECT o.order_id, CAST(k.line_number AS INTEGER) AS line_number,
       'SKU_' || lpad(CAST((7 * o.order_id + 13 * k.line_number) % 150 + 1 AS VARCHAR), 3, '0') AS sku,
       CAST((3 * o.order_id + 17 * k.line_number) % 20 + 1 AS INTEGER) AS ordered_qty,
       'CLOSED' AS line_status, o.order_created_at AS order_line_created_at, o.run_date
FROM (SELECT DISTINCT order_id, order_created_at, run_date FROM stg_orders) o
JOIN (SELECT unnest(range(1, 5)) AS line_number) k
  ON k.line_number <= CASE WHEN o.order_id % 10 <= 4 THEN 1 WHEN o.order_id % 10 <= 7 THEN 2
                           WHEN o.order_id % 10 = 8 THEN 3 ELSE 4 END
