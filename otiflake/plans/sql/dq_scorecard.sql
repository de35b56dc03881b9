SELECT 'Missing Promise' AS issue_type, (SELECT count(*) FROM (SELECT 'DQ_PRM_001' AS rule_id, 'Missing or invalid promise dates' AS rule_description, l.order_id, l.line_number,
       p.promised_ship_date, p.promised_delivery_date
FROM f_order_lines l LEFT JOIN f_promises p USING (order_id, line_number)
WHERE p.order_id IS NULL OR p.promised_delivery_date < p.promised_ship_date)) AS issue_count, 'High' AS severity
UNION ALL SELECT 'Missing Delivery Event', (SELECT count(*) FROM ols WHERE actual_delivery_at IS NULL), 'Medium'
UNION ALL SELECT 'Invalid Order Qty', (SELECT count(*) FROM (SELECT 'DQ_ORD_002' AS rule_id, 'Ordered quantity is zero or negative' AS rule_description, order_id, line_number, ordered_qty
FROM f_order_lines WHERE ordered_qty <= 0)), 'High'
UNION ALL SELECT 'Orphaned Order Line', (SELECT count(*) FROM (SELECT 'DQ_ORD_001' AS rule_id, 'Order line without matching order' AS rule_description, l.order_id, l.line_number
FROM f_order_lines l WHERE NOT EXISTS (SELECT 1 FROM f_orders o WHERE o.order_id = l.order_id))), 'Critical'
UNION ALL SELECT 'Delivered Before Shipped', (SELECT count(*) FROM (SELECT 'DQ_EVT_001' AS rule_id, 'Delivered event occurs before shipment creation' AS rule_description,
       e.shipment_id, e.event_time, s.shipment_created_at
FROM f_events e JOIN f_shipments s USING (shipment_id)
WHERE e.event_type = 'DELIVERED' AND e.event_time < s.shipment_created_at)), 'Critical'
UNION ALL SELECT 'Duplicate Tracking Event', (SELECT count(*) FROM (SELECT 'DQ_EVT_002' AS rule_id, 'Duplicate tracking events detected' AS rule_description,
       shipment_id, event_type, event_time, count(*) AS duplicate_count
FROM f_events GROUP BY shipment_id, event_type, event_time HAVING count(*) > 1)), 'Low'
