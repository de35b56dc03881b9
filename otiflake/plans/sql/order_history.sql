, drops AS (
  SELECT order_id, run_date, customer_code, service_level_code, order_created_at, order_status,
         concat_ws('|', customer_code, service_level_code, order_created_at, order_status) AS state
  FROM (
    SELECT o.*, row_number() OVER (
      PARTITION BY order_id, run_date
      ORDER BY customer_code DESC, service_level_code DESC, order_created_at DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM stg_orders o
    WHERE customer_code IS NOT NULL AND service_level_code IN (SELECT service_level_code FROM service_level_master)
  ) WHERE rn = 1
),
compared AS (SELECT *, lag(state) OVER (PARTITION BY order_id ORDER BY run_date) AS before FROM drops),
begun AS (SELECT * FROM compared WHERE before IS NULL OR before <> state)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_code, service_level_code, order_created_at, order_status,
       run_date AS valid_from, lead(run_date) OVER w AS valid_to
FROM begun WINDOW w AS (PARTITION BY order_id ORDER BY run_date)
