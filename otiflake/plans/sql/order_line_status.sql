SELECT order_id, line_number, ordered_qty, total_shipped_qty, actual_delivery_at,
       promised_delivery_date, is_on_time, is_in_full, is_otif
FROM ols
