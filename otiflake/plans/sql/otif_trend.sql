SELECT promised_delivery_date, order_lines, otif_lines, otif_rate, 0.9::DOUBLE AS target,
       CASE WHEN otif_rate >= 0.90 THEN 'Green' WHEN otif_rate >= 0.85 THEN 'Orange' ELSE 'Red' END AS band
FROM (
  SELECT promised_delivery_date, count(*) AS order_lines, CAST(sum(is_otif) AS BIGINT) AS otif_lines,
         CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate
  FROM ols WHERE promised_delivery_date IS NOT NULL GROUP BY promised_delivery_date
)
