SELECT carrier_code, lateness_bucket, count(*) AS delivered_lines,
       CASE WHEN sum(count(*)) OVER (PARTITION BY carrier_code) = 0 THEN NULL
            ELSE CAST((2 * count(*) * 10000 + CAST(sum(count(*)) OVER (PARTITION BY carrier_code) AS BIGINT))
                      // (2 * CAST(sum(count(*)) OVER (PARTITION BY carrier_code) AS BIGINT)) AS DOUBLE) / 10000 END AS share
FROM (
  SELECT DISTINCT carrier_code, order_id, line_number, lateness_bucket
  FROM labels WHERE shipment_id IS NOT NULL AND actual_delivery_at IS NOT NULL
)
GROUP BY carrier_code, lateness_bucket
