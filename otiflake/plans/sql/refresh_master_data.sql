, before AS (
  SELECT 'customer' AS dimension, customer_code AS code, customer_name AS name FROM d_customers
  UNION ALL SELECT 'product', sku, product_name FROM d_products
  UNION ALL SELECT 'carrier', carrier_code, carrier_name FROM d_carriers
  UNION ALL SELECT 'warehouse', warehouse_code, warehouse_name FROM d_warehouses
),
curated AS (
  SELECT 'customer' AS dimension, customer_code AS code, customer_name AS name FROM customer_master
  UNION ALL SELECT 'product', sku, product_name FROM product_master
  UNION ALL SELECT 'carrier', carrier_code, carrier_name FROM carrier_master
  UNION ALL SELECT 'warehouse', warehouse_code, warehouse_name FROM warehouse_master
)
SELECT dimension, code, b.name AS previous_name, coalesce(c.name, b.name) AS name FROM before b LEFT JOIN curated c USING (dimension, code)
