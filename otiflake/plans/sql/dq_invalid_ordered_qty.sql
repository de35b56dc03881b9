SELECT 'DQ_ORD_002' AS rule_id, 'Ordered quantity is zero or negative' AS rule_description, order_id, line_number, ordered_qty
FROM f_order_lines WHERE ordered_qty <= 0
