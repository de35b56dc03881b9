SELECT p.promised_delivery_date, count(DISTINCT o.customer_code) AS approx_customers
FROM f_order_lines l JOIN f_promises p USING (order_id, line_number) JOIN f_orders o USING (order_id)
GROUP BY p.promised_delivery_date
