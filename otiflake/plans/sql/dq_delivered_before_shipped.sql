SELECT 'DQ_EVT_001' AS rule_id, 'Delivered event occurs before shipment creation' AS rule_description,
       e.shipment_id, e.event_time, s.shipment_created_at
FROM f_events e JOIN f_shipments s USING (shipment_id)
WHERE e.event_type = 'DELIVERED' AND e.event_time < s.shipment_created_at
