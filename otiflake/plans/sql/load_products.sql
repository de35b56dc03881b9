SELECT * FROM d_products
