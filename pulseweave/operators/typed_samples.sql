-- One typed sample per usable message.
SELECT topic_partition, log_offset, arrived_at, event_time,
    if(json_type(payload, '/patient_id') = 'VARCHAR', payload ->> '/patient_id', NULL) AS patient_id,
    if(json_type(payload, '/device_id') = 'VARCHAR', payload ->> '/device_id', NULL) AS device_id,
    try_cast((payload -> '/sample_index')::VARCHAR AS BIGINT) AS sample_index,
    try_cast((payload -> '/channel_0')::VARCHAR AS DOUBLE) AS channel_0,
    try_cast((payload -> '/channel_1')::VARCHAR AS DOUBLE) AS channel_1,
    try_cast((payload -> '/sampling_rate')::VARCHAR AS INTEGER) AS sampling_rate,
    if(json_type(payload, '/annotation') = 'VARCHAR', payload ->> '/annotation', NULL) AS annotation,
    if(json_type(payload, '/annotation_label') = 'VARCHAR', payload ->> '/annotation_label', NULL) AS annotation_label,
    CASE (payload -> '/is_arrhythmia')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_arrhythmia
FROM (${decoded_messages})
WHERE event_time IS NOT NULL
