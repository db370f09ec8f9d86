SELECT record_id, sample_index,
    CASE WHEN isnan(channel_0) THEN 0 WHEN isinf(channel_0) THEN nextafter(channel_0, 0)
        ELSE channel_0 END AS channel_0,
    CASE WHEN isnan(channel_1) THEN 0 WHEN isinf(channel_1) THEN nextafter(channel_1, 0)
        ELSE channel_1 END AS channel_1,
    coalesce(symbol, '') AS annotation, coalesce(label, '') AS annotation_label,
    coalesce(is_arrhythmia, false) AS is_arrhythmia
FROM (${stored_samples})
    LEFT JOIN (${final_marks}) USING (record_id, sample_index)
    LEFT JOIN beat_symbols USING (symbol)
