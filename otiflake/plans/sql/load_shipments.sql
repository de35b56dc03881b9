SELECT * FROM f_shipments
