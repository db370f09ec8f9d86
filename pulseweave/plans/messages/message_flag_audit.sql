SELECT annotation, symbol IS NOT NULL AS listed, count(*) AS sample_count,
    count(*) FILTER (sent.is_arrhythmia <> coalesce(known.is_arrhythmia, false)) AS wrong_flags,
    count(*) FILTER (sent.is_arrhythmia IS NULL) AS null_flags,
    count(*) FILTER (annotation_label <> coalesce(label, '')) AS wrong_labels
FROM (${typed_samples}) sent LEFT JOIN beat_symbols known ON symbol = annotation
GROUP BY ALL
