SELECT origin_country, dest_country, origin_city || ' → ' || dest_city AS lane_name,
       count(*) AS order_lines, CAST(sum(o) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(o) AS BIGINT)) * ((2 * abs(CAST(sum(o) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate
FROM (
  SELECT s.origin_country, s.origin_city, s.dest_country, s.dest_city, sl.order_id, sl.line_number, max(l.is_otif) AS o
  FROM f_shipment_lines sl JOIN f_shipments s USING (shipment_id)
  JOIN ols l ON l.order_id = sl.order_id AND l.line_number = sl.line_number
  GROUP BY 1, 2, 3, 4, 5, 6
) GROUP BY origin_country, origin_city, dest_country, dest_city
ORDER BY otif_rate, lane_name, origin_country, dest_country
LIMIT 10
