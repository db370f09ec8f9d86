SELECT patient_id, window_start, (row_number() OVER w)::INTEGER AS version,
    processing_ts AS valid_from, lead(processing_ts) OVER w AS valid_to, sample_count, arrhythmia_type, severity,
    version > 1 AND (arrhythmia_type IS DISTINCT FROM lag(arrhythmia_type) OVER w
        OR severity IS DISTINCT FROM lag(severity) OVER w) AS verdict_changed
FROM (${lake_rows})
WHERE patient_id IS NOT NULL
WINDOW w AS (PARTITION BY patient_id, window_start ORDER BY processing_ts)
QUALIFY count(*) OVER (PARTITION BY patient_id, window_start) > 1
