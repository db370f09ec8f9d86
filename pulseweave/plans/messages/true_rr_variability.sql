WITH windowed AS (${windowed_samples}),
amplitudes AS (
    SELECT patient_id, window_start, round(100 * stddev_samp(channel_0), 2) AS rr_std_ms FROM windowed GROUP BY ALL),
beats AS (
    SELECT DISTINCT patient_id, window_start, epoch_us(event_time) AS micros
    FROM windowed JOIN beat_symbols ON symbol = annotation AND is_beat),
intervals AS (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY patient_id, window_start ORDER BY micros)) / 1000 AS ms
    FROM beats),
rhythms AS (
    SELECT patient_id, window_start, count(*) AS true_beats, round(stddev_samp(ms), 2) AS sdnn_ms
    FROM intervals GROUP BY ALL HAVING count(*) >= 3)
SELECT *,
    (sdnn_ms > 50, sdnn_ms > 100) = (coalesce(rr_std_ms, 0) > 50, coalesce(rr_std_ms, 0) > 100) AS same_band
FROM rhythms JOIN amplitudes USING (patient_id, window_start)
