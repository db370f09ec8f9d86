WITH figures AS (
    SELECT patient_id, window_start, processing_ts, beat_count, heart_rate_bpm, rr_std_ms, arrhythmia_types,
        arrhythmia_type AS stored_type, severity AS stored_severity, requires_alert AS stored_alert
    FROM (${lake_rows}))
SELECT patient_id, window_start, processing_ts, stored_type, stored_severity, stored_alert,
    arrhythmia_type AS new_type, severity AS new_severity, requires_alert AS new_alert
FROM (${rule_verdicts})
WHERE (stored_type = arrhythmia_type AND stored_severity = severity AND stored_alert = requires_alert) IS NOT TRUE
