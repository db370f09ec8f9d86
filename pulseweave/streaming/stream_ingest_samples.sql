SELECT arrived_at::DATE AS arrival_date, topic_partition,
    CASE WHEN payload IS NULL THEN 'bad_json' WHEN event_time IS NULL THEN 'bad_timestamp' ELSE 'stored' END AS outcome,
    count(*) AS message_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (${decoded_messages})
GROUP BY ALL
