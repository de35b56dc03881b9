SELECT 'DQ_PRM_001' AS rule_id, 'Missing or invalid promise dates' AS rule_description, l.order_id, l.line_number,
       p.promised_ship_date, p.promised_delivery_date
FROM f_order_lines l LEFT JOIN f_promises p USING (order_id, line_number)
WHERE p.order_id IS NULL OR p.promised_delivery_date < p.promised_ship_date
