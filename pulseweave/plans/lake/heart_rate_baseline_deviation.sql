SELECT patient_id, window_start, heart_rate_bpm, count(*) OVER past AS baseline_windows,
    CASE WHEN baseline_windows >= 12 THEN avg(heart_rate_bpm) OVER past END AS baseline_bpm,
    heart_rate_bpm / nullif(baseline_bpm, 0) AS rate_ratio
FROM (${current_windows})
WHERE usable
WINDOW past AS (
    PARTITION BY patient_id ORDER BY window_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 30 SECOND PRECEDING)
