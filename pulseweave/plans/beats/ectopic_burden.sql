WITH hours AS (
    SELECT patient_id, count(*) AS recording_count, sum(sig_len / fs / 3600) AS recorded_hours
    FROM recordings GROUP BY ALL)
SELECT patient_id, recording_count, recorded_hours, count(symbol) AS beat_count,
    count(*) FILTER (symbol IN ('V', 'E', 'F')) AS ventricular_beats,
    count(*) FILTER (symbol IN ('A', 'a', 'J', 'S', 'j')) AS atrial_beats,
    ventricular_beats / nullif(beat_count, 0) AS ventricular_share,
    atrial_beats / nullif(beat_count, 0) AS atrial_share,
    (ventricular_beats + atrial_beats) / nullif(recorded_hours, 0) AS ectopic_per_hour
FROM hours LEFT JOIN (${known_beats}) USING (patient_id)
GROUP BY patient_id, recording_count, recorded_hours
