, staged AS (
  SELECT 'customer' AS dimension, customer_code AS staged_code FROM stg_orders
  UNION ALL SELECT 'service_level', service_level_code FROM stg_orders
  UNION ALL SELECT 'product', sku FROM stg_order_lines
  UNION ALL SELECT 'carrier', carrier_code FROM stg_shipments
  UNION ALL SELECT 'warehouse', warehouse_code FROM stg_shipments
),
master AS (
  SELECT DISTINCT *, lower(strip_accents(trim(code, ' '))) AS plain FROM (
    SELECT 'customer' AS dimension, customer_code AS code FROM customer_master
    UNION ALL SELECT 'service_level', service_level_code FROM service_level_master
    UNION ALL SELECT 'product', sku FROM product_master
    UNION ALL SELECT 'carrier', carrier_code FROM carrier_master
    UNION ALL SELECT 'warehouse', warehouse_code FROM warehouse_master
  ) WHERE code IS NOT NULL
),
unknown AS (
  SELECT dimension, staged_code, lower(strip_accents(trim(staged_code, ' '))) AS plain, count(*) AS staged_rows
  FROM staged WHERE staged_code IS NOT NULL AND (dimension, staged_code) NOT IN (SELECT (dimension, code) FROM master) GROUP BY ALL
)
SELECT u.dimension, staged_code, staged_rows, count(code) AS candidates, CASE WHEN count(code) = 1 THEN min(code) END AS master_code
FROM unknown u LEFT JOIN master m ON u.dimension = m.dimension AND u.plain = m.plain
GROUP BY u.dimension, staged_code, staged_rows
