WITH windows AS (SELECT *, window_start::DATE AS report_date FROM (${current_windows})),
days AS (
    SELECT patient_id, report_date, count(*) AS window_count, 5 * count(*) AS monitored_seconds,
        count(*) FILTER (requires_alert) AS alert_windows, alert_windows / window_count AS alert_share,
        min(heart_rate_bpm) FILTER (usable) AS min_bpm,
        median(heart_rate_bpm) FILTER (usable) AS median_bpm,
        max(heart_rate_bpm) FILTER (usable) AS max_bpm
    FROM windows GROUP BY patient_id, report_date),
leaders AS (
    SELECT patient_id, report_date, arrhythmia_type AS leading_type
    FROM windows WHERE requires_alert AND arrhythmia_type IS NOT NULL
    GROUP BY patient_id, report_date, arrhythmia_type
    QUALIFY row_number() OVER (PARTITION BY patient_id, report_date ORDER BY count(*) DESC, arrhythmia_type) = 1)
SELECT * FROM days LEFT JOIN leaders USING (patient_id, report_date)
