SELECT otif_rate, total_orders, avg_delivery_days, late_lines,
       coalesce(otif_rate >= 0.90, false) AS meets_otif_target, late_lines <= 125 AS meets_late_target
FROM (
  SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate,
         count(DISTINCT order_id) AS total_orders,
         CASE WHEN (count(dd)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(dd) AS BIGINT)) * ((2 * abs(CAST(sum(dd) AS BIGINT)) * 100 + (count(dd))) // (2 * (count(dd)))) AS DOUBLE) / 100 END AS avg_delivery_days,
         count(*) FILTER (WHERE CAST(actual_delivery_at AS DATE) > promised_delivery_date) AS late_lines
  FROM (
    SELECT o.*, CASE WHEN o.actual_delivery_at IS NOT NULL
                     THEN date_diff('day', fs.first_ship, CAST(o.actual_delivery_at AS DATE)) END AS dd
    FROM ols o LEFT JOIN (
      SELECT sl.order_id, sl.line_number, min(CAST(s.actual_ship_at AS DATE)) AS first_ship
      FROM f_shipment_lines sl JOIN f_shipments s USING (shipment_id)
      GROUP BY sl.order_id, sl.line_number
    ) fs USING (order_id, line_number)
  )
)
