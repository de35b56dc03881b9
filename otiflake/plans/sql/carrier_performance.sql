SELECT carrier_name, count(*) AS order_lines, CAST(sum(o) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(o) AS BIGINT)) * ((2 * abs(CAST(sum(o) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate
FROM (
  SELECT c.carrier_name AS carrier_name, sl.order_id, sl.line_number, sum(is_otif) AS o
  FROM f_shipment_lines sl
  JOIN f_shipments s USING (shipment_id)
  JOIN d_carriers c ON c.carrier_code = s.carrier_code
  JOIN ols l ON l.order_id = sl.order_id AND l.line_number = sl.line_number
  GROUP BY 1, 2, 3
) GROUP BY carrier_name
