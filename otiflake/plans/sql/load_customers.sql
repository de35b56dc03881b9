SELECT * FROM d_customers
