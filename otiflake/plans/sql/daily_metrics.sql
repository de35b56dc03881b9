SELECT promised_delivery_date AS calendar_date,
       CAST(year(promised_delivery_date) AS INTEGER) AS year, CAST(month(promised_delivery_date) AS INTEGER) AS month,
       monthname(promised_delivery_date) AS month_name, CAST(weekofyear(promised_delivery_date) AS INTEGER) AS week_of_year,
       CAST(isodow(promised_delivery_date) AS INTEGER) AS day_of_week, isodow(promised_delivery_date) >= 6 AS is_weekend,
       count(DISTINCT order_id) AS total_orders, count(*) AS total_order_lines,
       CAST(sum(ordered_qty) AS BIGINT) AS total_units_ordered, CAST(sum(shipped_qty) AS BIGINT) AS total_units_shipped,
       CAST(sum(is_otif) AS BIGINT) AS otif_lines, CAST(sum(is_on_time) AS BIGINT) AS on_time_lines,
       CAST(sum(is_in_full) AS BIGINT) AS in_full_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_on_time) AS BIGINT)) * ((2 * abs(CAST(sum(is_on_time) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS on_time_rate,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_in_full) AS BIGINT)) * ((2 * abs(CAST(sum(is_in_full) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS in_full_rate,
       CASE WHEN (count(days_late)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(days_late) AS BIGINT)) * ((2 * abs(CAST(sum(days_late) AS BIGINT)) * 100 + (count(days_late))) // (2 * (count(days_late)))) AS DOUBLE) / 100 END AS avg_days_late,
       CAST(max(days_late) AS INTEGER) AS max_days_late,
       CASE WHEN (count(transit_days)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(transit_days) AS BIGINT)) * ((2 * abs(CAST(sum(transit_days) AS BIGINT)) * 100 + (count(transit_days))) // (2 * (count(transit_days)))) AS DOUBLE) / 100 END AS avg_transit_days
FROM labels WHERE promised_delivery_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
  AND order_id IN (SELECT order_id FROM f_orders)
  AND (order_id, line_number) IN (SELECT (order_id, line_number) FROM f_order_lines WHERE created_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31')
GROUP BY promised_delivery_date
