SELECT * FROM f_events
