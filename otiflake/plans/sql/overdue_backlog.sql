, lines AS (
  SELECT promised_delivery_date AS p, CAST(actual_delivery_at AS DATE) AS d FROM ols WHERE promised_delivery_date IS NOT NULL
),
days AS (
  SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS x FROM stg_tracking_events
)
SELECT x AS calendar_date,
       count(*) FILTER (p <= x AND (d IS NULL OR d > x)) AS overdue_lines,
       count(*) FILTER (p = x AND (d IS NULL OR d > x)) AS newly_overdue,
       count(*) FILTER (d = x AND p < x) AS delivered_late,
       CAST(max(x - p) FILTER (p <= x AND (d IS NULL OR d > x)) AS INTEGER) AS oldest_days
FROM days LEFT JOIN lines ON TRUE GROUP BY x
