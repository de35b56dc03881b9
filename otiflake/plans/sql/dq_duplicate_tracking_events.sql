SELECT 'DQ_EVT_002' AS rule_id, 'Duplicate tracking events detected' AS rule_description,
       shipment_id, event_type, event_time, count(*) AS duplicate_count
FROM f_events GROUP BY shipment_id, event_type, event_time HAVING count(*) > 1
