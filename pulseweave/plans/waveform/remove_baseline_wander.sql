SELECT record_id, sample_index, (count(*) OVER nearby)::INTEGER AS neighbours,
    avg(channel_0) OVER nearby AS baseline_mv, channel_0 - baseline_mv AS corrected_mv
FROM (${stored_samples}) JOIN recordings USING (record_id)
WHERE isfinite(channel_0)
WINDOW nearby AS (PARTITION BY record_id ORDER BY sample_index RANGE BETWEEN fs // 2 PRECEDING AND fs // 2 FOLLOWING)
