SELECT o.service_level_code, count(*) AS order_lines, CAST(sum(is_otif) AS BIGINT) AS otif_lines,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_otif) AS BIGINT)) * ((2 * abs(CAST(sum(is_otif) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS otif_rate,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_on_time) AS BIGINT)) * ((2 * abs(CAST(sum(is_on_time) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS on_time_rate,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(CAST(sum(is_in_full) AS BIGINT)) * ((2 * abs(CAST(sum(is_in_full) AS BIGINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10000 END AS in_full_rate
FROM ols l JOIN f_orders o USING (order_id)
GROUP BY o.service_level_code
