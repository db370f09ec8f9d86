SELECT patient_id, window_start, heart_rate_bpm, coalesce(arrhythmia_type, 'UNKNOWN') AS arrhythmia_type, severity,
    max(window_start) FILTER (requires_alert) OVER patient AS last_alert_start, count(*) OVER patient AS rows_seen
FROM (${lake_rows})
WHERE patient_id IS NOT NULL
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY row_number() OVER (patient ORDER BY window_start DESC, processing_ts DESC) = 1
