SELECT w.run_date,
       count(*) FILTER (WHERE CAST(w.event_time AS DATE) < w.run_date - 2) AS too_old,
       count(*) FILTER (WHERE CAST(w.event_time AS DATE) > w.run_date) AS future,
       count(*) FILTER (WHERE w.in_window AND w.run_date > f.first_run) AS already_stored,
       count(*) FILTER (WHERE w.in_window AND w.run_date = f.first_run) AS loaded
FROM ev_window w LEFT JOIN ev_first f
  ON w.shipment_id = f.shipment_id AND w.event_type = f.event_type AND w.event_time = f.event_time
GROUP BY w.run_date
