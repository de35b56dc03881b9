SELECT order_id, line_number, shipment_id, CAST(days_late AS INTEGER) AS days_late,
       CAST(ship_days_late AS INTEGER) AS ship_days_late, CAST(transit_days AS INTEGER) AS transit_days,
       delivery_status, lateness_bucket
FROM labels
