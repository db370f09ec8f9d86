WITH seconds AS (
    SELECT record_id, frequency_hz,
        2 * sqrt(avg(channel_0 * cos(angle)) ^ 2 + avg(channel_0 * sin(angle)) ^ 2) AS amplitude
    FROM (
        SELECT *, 2 * pi() * (frequency_hz * sample_index % fs) / fs AS angle
        FROM (${stored_samples}) JOIN recordings USING (record_id), unnest([50, 60]) mains(frequency_hz))
    WHERE isfinite(channel_0) AND 2 * frequency_hz < fs
    GROUP BY record_id, frequency_hz, fs, floor(sample_index / fs)
    HAVING count(*) = fs)
SELECT record_id, frequency_hz, count(*) AS measured_seconds, count(*) FILTER (amplitude >= 0.02) AS humming_seconds,
    avg(amplitude) AS mean_mv, max(amplitude) AS max_mv
FROM seconds
GROUP BY ALL
