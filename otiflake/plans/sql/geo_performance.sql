SELECT c.country, c.region, count(*) AS order_lines, CAST(sum(is_otif) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate
FROM ols l JOIN f_orders o USING (order_id) LEFT JOIN d_customers c ON c.customer_code = o.customer_code
GROUP BY c.country, c.region
