SELECT patient_id, window_start, severity, heart_rate_bpm, sample_count / 10800 AS coverage,
    beat_count * 21600 / sample_count AS corrected_bpm, beat_count * 21600 >= 60 * sample_count AS spurious
FROM (${current_windows})
WHERE arrhythmia_type = 'Bradycardia' AND requires_alert AND sample_count BETWEEN 1 AND 10799
