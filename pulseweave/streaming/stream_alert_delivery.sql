SELECT patient_id, window_start, window_end, arrhythmia_type, severity, triggered_rule, heart_rate_bpm, rr_std_ms,
    confidence, beat_count::INTEGER AS beat_count, arrhythmia_count::INTEGER AS arrhythmia_count
FROM (${stream_arrhythmia_monitor})
WHERE requires_alert AND length(patient_id) <= 20
