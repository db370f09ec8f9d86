SELECT patient_id, window_start, processing_ts, arrhythmia_type, severity
FROM (${lake_rows}) due
WHERE patient_id IS NOT NULL AND requires_alert AND NOT EXISTS (
    SELECT 1 FROM (${alert_rows}) alert
    WHERE alert.patient_id = due.patient_id AND alert.window_start = due.window_start
        AND created_at BETWEEN processing_ts AND processing_ts + INTERVAL 60 SECOND)
