WITH rates AS (
    SELECT record_id, count(*) AS windows,
        avg(heart_rate_bpm) AS mean_bpm, min(heart_rate_bpm) AS min_bpm, max(heart_rate_bpm) AS max_bpm
    FROM (${record_heart_rate}) GROUP BY ALL),
marks AS (SELECT record_id, count(DISTINCT ann_seq) AS annotations FROM beat_annotations GROUP BY ALL)
SELECT record_id, record_name, len(sig_name)::INTEGER AS channel_count, fs, sig_len,
    sig_len / fs / 60 AS duration_minutes, coalesce(annotations, 0) AS annotation_count,
    coalesce(windows, 0) AS window_count, mean_bpm, min_bpm, max_bpm
FROM recordings LEFT JOIN rates USING (record_id) LEFT JOIN marks USING (record_id)
