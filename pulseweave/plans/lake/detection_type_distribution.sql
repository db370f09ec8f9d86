SELECT arrhythmia_type, count(*) AS window_count, count(*) FILTER (requires_alert) AS alert_windows,
    count(DISTINCT patient_id) AS patient_count,
    count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, arrhythmia_type))::INTEGER AS place
FROM window_history
WHERE arrhythmia_type IS NOT NULL
GROUP BY arrhythmia_type
