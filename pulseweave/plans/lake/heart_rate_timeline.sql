SELECT patient_id,
    (row_number() OVER (PARTITION BY patient_id ORDER BY window_start, processing_ts))::INTEGER AS point,
    window_start, heart_rate_bpm, coalesce(arrhythmia_type, 'UNKNOWN') AS arrhythmia_type
FROM (${newest_windows})
WHERE patient_id IS NOT NULL
