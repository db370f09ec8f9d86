SELECT record_id, bucket_size, floor(sample_index / bucket_size)::BIGINT AS bucket, count(*) AS sample_count,
    min(channel_0) FILTER (isfinite(channel_0)) AS min_channel_0,
    max(channel_0) FILTER (isfinite(channel_0)) AS max_channel_0,
    min(channel_1) FILTER (isfinite(channel_1)) AS min_channel_1,
    max(channel_1) FILTER (isfinite(channel_1)) AS max_channel_1
FROM (SELECT *, unnest([36, 360, 3600]) AS bucket_size FROM (${stored_samples}))
GROUP BY ALL
