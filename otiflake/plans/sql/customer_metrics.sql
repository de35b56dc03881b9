SELECT c.customer_segment, c.country, c.region, promised_delivery_date,
       count(DISTINCT o.customer_code) AS unique_customers, count(DISTINCT r.order_id) AS total_orders,
       count(*) AS total_order_lines, CAST(sum(ordered_qty) AS BIGINT) AS total_units_ordered,
       CAST(sum(is_otif) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate,
       CASE WHEN (count(days_late)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(days_late) AS BIGINT)) * ((2 * abs(CAST(sum(days_late) AS BIGINT)) * 100 + (count(days_late))) // (2 * (count(days_late)))) AS DOUBLE) / 100 END AS avg_days_late
FROM labels r JOIN f_orders o ON o.order_id = r.order_id
LEFT JOIN d_customers c ON c.customer_code = o.customer_code
WHERE promised_delivery_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
GROUP BY c.customer_segment, c.country, c.region, promised_delivery_date
