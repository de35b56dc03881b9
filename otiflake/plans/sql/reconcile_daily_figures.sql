, line_rows AS (
  SELECT order_id, line_number, count(*) AS n FROM rows_ GROUP BY order_id, line_number
),
lines AS (
  SELECT o.promised_delivery_date, o.is_otif, r.n,
         (f.order_id IS NOT NULL AND l.created_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31') IS TRUE AS stays
  FROM ols o JOIN line_rows r USING (order_id, line_number) JOIN f_order_lines l USING (order_id, line_number)
  LEFT JOIN f_orders f ON f.order_id = o.order_id
  WHERE o.promised_delivery_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
),
days AS (
  SELECT promised_delivery_date, count(*) AS report, CAST(sum(is_otif) AS BIGINT) AS report_otif, count(*) FILTER (stays) AS kept,
         count(*) FILTER (stays AND is_otif = 1) AS kept_otif, CAST(coalesce(sum(n) FILTER (stays), 0) AS BIGINT) AS mart,
         CAST(sum(n) FILTER (stays AND is_otif = 1) AS BIGINT) AS mart_otif
  FROM lines GROUP BY promised_delivery_date
)
SELECT promised_delivery_date, report AS report_lines, report - kept AS left_out_lines, mart - kept AS repeated_rows, mart AS mart_rows,
       CAST((2 * report_otif * 10000 + report) // (2 * report) AS DOUBLE) / 10000 AS report_otif_rate,
       CASE WHEN mart > 0 THEN CAST((2 * coalesce(mart_otif, 0) * 10000 + mart) // (2 * mart) AS DOUBLE) / 10000 END AS mart_otif_rate,
       CASE WHEN kept > 0 THEN CAST((2 * kept_otif * 10000 + kept) // (2 * kept) AS DOUBLE) / 10000 END AS mart_otif_rate_once
FROM days
