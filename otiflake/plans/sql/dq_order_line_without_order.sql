SELECT 'DQ_ORD_001' AS rule_id, 'Order line without matching order' AS rule_description, l.order_id, l.line_number
FROM f_order_lines l WHERE NOT EXISTS (SELECT 1 FROM f_orders o WHERE o.order_id = l.order_id)
