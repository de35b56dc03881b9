, per_drop AS (
  SELECT order_id, line_number, run_date, promised_delivery_date FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY p.order_id, p.line_number, p.run_date
      ORDER BY p.promised_delivery_date DESC NULLS LAST) AS rn
    FROM stg_promises p JOIN line_first f USING (order_id, line_number)
    WHERE p.run_date >= f.line_first_run
  ) WHERE rn = 1
),
per_line AS (
  SELECT order_id, line_number,
         arg_min(promised_delivery_date, run_date) AS first_date,
         arg_max(promised_delivery_date, run_date) AS last_date
  FROM per_drop GROUP BY order_id, line_number
),
moved AS (
  SELECT last_date, date_diff('day', first_date, last_date) AS d FROM per_line
)
SELECT last_date AS promised_delivery_date, count(*) AS order_lines,
       count(*) FILTER (WHERE d > 0) AS moved_later,
       count(*) FILTER (WHERE d < 0) AS moved_earlier,
       CASE WHEN count(*) FILTER (WHERE d <> 0) = 0 THEN NULL
            ELSE CAST(sign(sum(d) FILTER (WHERE d <> 0))
                      * ((2 * abs(CAST(sum(d) FILTER (WHERE d <> 0) AS BIGINT)) * 100 + count(*) FILTER (WHERE d <> 0))
                         // (2 * count(*) FILTER (WHERE d <> 0))) AS DOUBLE) / 100 END AS avg_days_moved
FROM moved GROUP BY last_date
