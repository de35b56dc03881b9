SELECT run_date,
       CASE WHEN lag <= -1 THEN 'before event'
            WHEN lag = 0 THEN 'same day'
            WHEN lag BETWEEN 1 AND 2 THEN '1-2 days'
            WHEN lag BETWEEN 3 AND 15 THEN '3-15 days'
            ELSE '16+ days' END AS lag_bucket,
       count(*) AS events
FROM (
  SELECT run_date, date_diff('day', CAST(event_time AS DATE), CAST(ingested_at AS DATE)) AS lag
  FROM stg_tracking_events
)
GROUP BY 1, 2
