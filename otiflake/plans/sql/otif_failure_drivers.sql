, ways AS (
  SELECT order_id, line_number, carrier_code, warehouse_code, origin_city || ' → ' || dest_city AS lane
  FROM f_shipment_lines JOIN f_shipments USING (shipment_id)
),
shipped AS (
  SELECT DISTINCT order_id, line_number, 'carrier' AS dimension, carrier_code AS member FROM ways WHERE carrier_code IS NOT NULL
  UNION ALL SELECT DISTINCT order_id, line_number, 'warehouse', warehouse_code FROM ways WHERE warehouse_code IS NOT NULL
  UNION ALL SELECT DISTINCT order_id, line_number, 'lane', lane FROM ways WHERE lane IS NOT NULL
),
members AS (
  SELECT o.order_id, o.line_number, is_otif, d.dimension, s.member
  FROM ols o CROSS JOIN (VALUES ('carrier'), ('warehouse'), ('lane')) d(dimension)
  LEFT JOIN shipped s ON s.order_id = o.order_id AND s.line_number = o.line_number AND s.dimension = d.dimension
  UNION ALL SELECT order_id, line_number, is_otif, 'service_level', service_level_code FROM ols LEFT JOIN f_orders USING (order_id)
  UNION ALL SELECT order_id, line_number, is_otif, 'customer_segment', customer_segment
    FROM ols LEFT JOIN f_orders USING (order_id) LEFT JOIN d_customers USING (customer_code)
  UNION ALL SELECT order_id, line_number, is_otif, 'product_category', product_category
    FROM ols JOIN f_order_lines USING (order_id, line_number) LEFT JOIN d_products USING (sku)
),
totals AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(1 - is_otif) AS HUGEINT) AS m FROM ols),
grouped AS (
  SELECT dimension, member, count(*) AS order_lines, CAST(sum(1 - is_otif) AS BIGINT) AS missed_lines FROM members GROUP BY ALL
),
scored AS (
  SELECT *, missed_lines * n - order_lines * m AS over_, n FROM grouped CROSS JOIN totals
),
rated AS (
  SELECT dimension, member, order_lines, missed_lines,
         CAST((2 * missed_lines * 10000 + order_lines) // (2 * order_lines) AS DOUBLE) / 10000 AS miss_rate,
         CAST(sign(over_) * ((2 * abs(over_) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS excess_missed
  FROM scored
)
SELECT *, CAST(rank() OVER (PARTITION BY dimension ORDER BY excess_missed DESC) AS INTEGER) AS driver_rank FROM rated
