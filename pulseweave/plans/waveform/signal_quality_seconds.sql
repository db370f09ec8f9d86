SELECT record_id, floor(sample_index / fs)::BIGINT AS time_s, count(*) AS sample_count,
    count(*) - count(mv) AS invalid_count, count(*) FILTER (mv >= 5.115 OR mv <= -5.12) AS clipped_count,
    min(mv) AS min_mv, max(mv) AS max_mv,
    CASE WHEN invalid_count > 0 THEN 'invalid' WHEN clipped_count > 0 THEN 'clipped'
        WHEN sample_count < fs THEN 'short' WHEN min_mv = max_mv THEN 'flat' ELSE 'good' END AS quality
FROM (SELECT *, CASE WHEN isfinite(channel_0) THEN channel_0 END AS mv FROM (${stored_samples}))
    JOIN recordings USING (record_id)
GROUP BY record_id, time_s, fs
