SELECT topic_partition, log_offset, arrived_at, msg_key,
    CASE WHEN payload IS NULL THEN 'bad_json' ELSE 'bad_timestamp' END AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes
FROM (${decoded_messages})
WHERE event_time IS NULL
