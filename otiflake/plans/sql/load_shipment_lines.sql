SELECT * FROM f_shipment_lines
