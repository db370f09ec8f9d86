SELECT patient_id, window_start, window_end, count(*) AS sample_count,
    avg(channel_0) AS mean_channel_0, stddev_samp(channel_0) AS std_channel_0,
    min(channel_0) AS min_channel_0, max(channel_0) AS max_channel_0,
    count(*) FILTER (annotation <> '') AS beat_count,
    count(*) FILTER (is_arrhythmia) AS arrhythmia_count,
    coalesce(string_agg(DISTINCT annotation, ',' ORDER BY annotation) FILTER (is_arrhythmia), '') AS arrhythmia_types,
    2::DOUBLE * beat_count AS heart_rate_bpm,
    round(100 * std_channel_0, 2) AS rr_std_ms
FROM (${windowed_samples})
GROUP BY patient_id, window_start, window_end
