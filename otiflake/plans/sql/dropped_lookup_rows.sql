SELECT run_date, table_name, dropped_rows FROM (
  SELECT run_date, 'stg_orders' AS table_name, count(*) AS dropped_rows FROM stg_orders
  WHERE customer_code IS NULL OR service_level_code NOT IN (SELECT service_level_code FROM service_level_master)
  GROUP BY run_date
  UNION ALL
  SELECT run_date, 'stg_order_lines', count(*) FROM stg_order_lines WHERE sku IS NULL GROUP BY run_date
  UNION ALL
  SELECT p.run_date, 'stg_promises', count(*) FROM stg_promises p LEFT JOIN line_first f USING (order_id, line_number)
  WHERE f.line_first_run IS NULL OR p.run_date < f.line_first_run GROUP BY p.run_date
  UNION ALL
  SELECT s.run_date, 'stg_shipment_lines', count(*) FROM stg_shipment_lines s LEFT JOIN line_first f USING (order_id, line_number)
  WHERE f.line_first_run IS NULL OR s.run_date < f.line_first_run GROUP BY s.run_date
) WHERE dropped_rows > 0
