WITH steps AS (
    SELECT *,
        window_start - lag(window_start) OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start) AS gap
    FROM (${distinct_alerts})),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECOND)
        OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start) AS episode
    FROM steps)
SELECT patient_id, arrhythmia_type, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 30 SECOND AS episode_end, count(*) AS alert_count,
    arg_max(severity, list_position(['Low', 'Medium', 'High', 'Critical'], severity)) AS worst_severity,
    min(heart_rate_bpm) FILTER (isfinite(heart_rate_bpm)) AS min_bpm,
    max(heart_rate_bpm) FILTER (isfinite(heart_rate_bpm)) AS max_bpm
FROM numbered
GROUP BY patient_id, arrhythmia_type, episode
