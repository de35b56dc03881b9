SELECT r.order_id, r.line_number, r.shipment_id, c.carrier_name, r.origin_city || ' → ' || r.dest_city AS lane_name,
       cu.country AS customer_country, o.service_level_code, r.promised_delivery_date, r.delivery_status, r.lateness_bucket
FROM labels r
LEFT JOIN d_carriers c ON c.carrier_code = r.carrier_code
LEFT JOIN f_orders o ON o.order_id = r.order_id
LEFT JOIN d_customers cu ON cu.customer_code = o.customer_code
