SELECT 'DQ_SHP_001' AS rule_id, 'Shipment line without valid shipment or order line' AS rule_description,
       sl.shipment_id, sl.order_id, sl.line_number
FROM f_shipment_lines sl
WHERE NOT EXISTS (SELECT 1 FROM f_shipments s WHERE s.shipment_id = sl.shipment_id)
   OR NOT EXISTS (SELECT 1 FROM f_order_lines l WHERE l.order_id = sl.order_id AND l.line_number = sl.line_number)
