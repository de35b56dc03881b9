SELECT c.carrier_code, c.carrier_name, c.carrier_type, promised_delivery_date,
       count(DISTINCT order_id) AS total_orders, count(*) AS total_order_lines,
       CAST(sum(shipped_qty) AS BIGINT) AS total_units_shipped, CAST(sum(is_otif) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_on_time) AS BIGINT)) * ((2 * abs(CAST(sum(is_on_time) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS on_time_rate,
       CASE WHEN (count(days_late)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(days_late) AS BIGINT)) * ((2 * abs(CAST(sum(days_late) AS BIGINT)) * 100 + (count(days_late))) // (2 * (count(days_late)))) AS DOUBLE) / 100 END AS avg_days_late, CASE WHEN (count(transit_days)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(transit_days) AS BIGINT)) * ((2 * abs(CAST(sum(transit_days) AS BIGINT)) * 100 + (count(transit_days))) // (2 * (count(transit_days)))) AS DOUBLE) / 100 END AS avg_transit_days
FROM labels r JOIN d_carriers c ON c.carrier_code = r.carrier_code
WHERE r.shipment_id IS NOT NULL AND promised_delivery_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
GROUP BY c.carrier_code, c.carrier_name, c.carrier_type, promised_delivery_date
