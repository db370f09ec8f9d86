SELECT * FROM (${detect_windows})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM (${typed_samples}))
