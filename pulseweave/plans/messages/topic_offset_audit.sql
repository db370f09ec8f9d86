SELECT topic_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS message_count,
    count(*) FILTER (lost > 0) AS gap_count,
    coalesce(sum(lost), 0)::BIGINT AS lost_offsets,
    coalesce(max(lost), 0) AS largest_gap
FROM (
    SELECT topic_partition, log_offset,
        log_offset - lag(log_offset) OVER (PARTITION BY topic_partition ORDER BY log_offset) - 1 AS lost
    FROM sample_messages)
GROUP BY ALL
