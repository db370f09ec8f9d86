SELECT patient_id, window_start, sample_count, beat_count, arrhythmia_type, severity, requires_alert,
    requires_alert::BIGINT AS alert_rows
FROM (${stream_arrhythmia_monitor})
