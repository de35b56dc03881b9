SELECT promised_delivery_date, count(*) AS order_lines, CAST(sum(is_otif) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate
FROM ols
WHERE promised_delivery_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
GROUP BY promised_delivery_date
