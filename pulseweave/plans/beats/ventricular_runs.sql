SELECT record_id, min(sample_index) AS first_index, max(sample_index) AS last_index, patient_id,
    count(*) AS beat_count, (last_index - first_index) / fs AS duration_s,
    60 * (beat_count - 1) / duration_s AS rate_bpm,
    60 * (beat_count - 1) * fs > 100 * (last_index - first_index) AS is_tachycardia
FROM (
    SELECT *, beat_no - row_number() OVER (PARTITION BY record_id ORDER BY beat_no) AS run
    FROM (${known_beats}) WHERE symbol IN ('V', 'E', 'F'))
GROUP BY record_id, patient_id, fs, run
HAVING count(*) >= 3
