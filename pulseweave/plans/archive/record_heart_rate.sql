WITH windows AS (SELECT record_id, fs, unnest(range(0, sig_len // fs - 30, 5)) AS time_s FROM recordings),
beats AS (SELECT DISTINCT * FROM beat_annotations WHERE symbol IN ('N', 'L', 'R', 'A', 'V', 'F', 'J'))
SELECT windows.record_id, time_s, count(sample_index) AS beats_in, 2::DOUBLE * count(sample_index) AS heart_rate_bpm
FROM windows LEFT JOIN beats
    ON beats.record_id = windows.record_id AND sample_index >= time_s * fs AND sample_index < (time_s + 30) * fs
GROUP BY ALL
