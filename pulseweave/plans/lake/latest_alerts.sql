SELECT (row_number() OVER (ORDER BY window_start DESC, patient_id, alert_id))::INTEGER AS place,
    alert_id, patient_id, window_start, arrhythmia_type, severity, triggered_rule,
    round_even(heart_rate_bpm, 1) AS heart_rate_bpm, beat_count, arrhythmia_count, place <= 8 AS displayed
FROM (${alert_rows})
QUALIFY place <= 200
