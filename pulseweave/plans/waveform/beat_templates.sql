WITH reached AS (
    SELECT record_id, symbol, sample_index, unnest(generate_series(-(fs // 4), 2 * fs // 5))::INTEGER AS sample_offset
    FROM (${known_beats}))
SELECT reached.record_id, symbol, sample_offset, count(*) AS beat_count,
    avg(channel_0) AS mean_mv, min(channel_0) AS min_mv, max(channel_0) AS max_mv
FROM reached JOIN (${stored_samples}) signal
    ON signal.record_id = reached.record_id AND signal.sample_index = reached.sample_index + sample_offset
WHERE isfinite(channel_0)
GROUP BY ALL
