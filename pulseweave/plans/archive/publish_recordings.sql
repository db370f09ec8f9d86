SELECT request_id, sample_index, patient_id AS msg_key, patient_id, 'wearable_' || patient_id AS device_id,
    make_timestamp(epoch_us(requested_at) + floor(sample_index * 1e6 / fs + 0.5)::BIGINT) AS event_time,
    channel_0, channel_1, fs AS sampling_rate, annotation, annotation_label, is_arrhythmia
FROM (${requested_samples})
