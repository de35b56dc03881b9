SELECT * FROM d_warehouses
