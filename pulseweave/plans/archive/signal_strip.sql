WITH marks AS (
    SELECT record_id, sample_index, string_agg(symbol, ',' ORDER BY ann_seq) AS joined
    FROM (SELECT DISTINCT * FROM beat_annotations) GROUP BY ALL)
SELECT record_id, sample_index AS strip_index, sample_index / fs AS time_s,
    CASE WHEN isfinite(channel_0) THEN channel_0 END AS channel_0, coalesce(joined, '') AS symbols
FROM (${stored_samples}) JOIN recordings USING (record_id) LEFT JOIN marks USING (record_id, sample_index)
WHERE sample_index >= 0 AND sample_index < 10 * fs
