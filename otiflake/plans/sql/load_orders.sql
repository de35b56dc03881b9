SELECT * FROM f_orders
