SELECT * FROM (${lake_rows})
ORDER BY window_start DESC, patient_id NULLS LAST, processing_ts DESC
LIMIT 600
