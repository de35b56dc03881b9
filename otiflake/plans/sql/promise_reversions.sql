SELECT order_id, line_number, run_date, previous_updated_at, new_updated_at, previous_delivery_date, new_delivery_date
FROM (
  SELECT order_id, line_number, run_date,
         lag(promise_updated_at) OVER (PARTITION BY order_id, line_number ORDER BY run_date) AS previous_updated_at,
         promise_updated_at AS new_updated_at,
         lag(promised_delivery_date) OVER (PARTITION BY order_id, line_number ORDER BY run_date) AS previous_delivery_date,
         promised_delivery_date AS new_delivery_date
  FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY p.order_id, p.line_number, p.run_date
      ORDER BY p.promise_updated_at DESC NULLS LAST, p.promised_delivery_date DESC NULLS LAST) AS rn
    FROM stg_promises p JOIN line_first f USING (order_id, line_number)
    WHERE p.run_date >= f.line_first_run
  ) WHERE rn = 1
) WHERE new_updated_at < previous_updated_at
