SELECT patient_id, event_time, sample_index, channel_0, channel_1, annotation, is_arrhythmia,
    count(*) OVER same AS copies,
    count(DISTINCT (channel_0, channel_1, annotation, is_arrhythmia)) OVER same > 1 AS corrected
FROM (${typed_samples})
WINDOW same AS (PARTITION BY patient_id, event_time, sample_index)
QUALIFY row_number() OVER (same ORDER BY arrived_at DESC, topic_partition DESC, log_offset DESC) = 1
