WITH windowed AS (${windowed_samples})
SELECT patient_id, window_start, count(DISTINCT (event_time, sample_index)) AS sample_count,
    count(DISTINCT (event_time, sample_index)) FILTER (annotation <> '') AS beat_count,
    2::DOUBLE * beat_count AS heart_rate_bpm
FROM windowed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM windowed)
GROUP BY patient_id, window_start
