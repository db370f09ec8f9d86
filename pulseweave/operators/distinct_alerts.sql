-- The last stored alert of each patient and window.
SELECT * FROM (${alert_rows})
QUALIFY row_number() OVER (PARTITION BY patient_id, window_start ORDER BY alert_id DESC) = 1
