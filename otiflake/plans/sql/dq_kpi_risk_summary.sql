SELECT 'MISSING_PROMISE' AS risk_type, (SELECT count(*) FROM (SELECT 'DQ_PRM_001' AS rule_id, 'Missing or invalid promise dates' AS rule_description, l.order_id, l.line_number,
       p.promised_ship_date, p.promised_delivery_date
FROM f_order_lines l LEFT JOIN f_promises p USING (order_id, line_number)
WHERE p.order_id IS NULL OR p.promised_delivery_date < p.promised_ship_date)) AS affected_rows
UNION ALL SELECT 'MISSING_DELIVERY_EVENT', (SELECT count(*) FROM ols WHERE actual_delivery_at IS NULL)
UNION ALL SELECT 'INVALID_ORDER_QTY', (SELECT count(*) FROM (SELECT 'DQ_ORD_002' AS rule_id, 'Ordered quantity is zero or negative' AS rule_description, order_id, line_number, ordered_qty
FROM f_order_lines WHERE ordered_qty <= 0))
