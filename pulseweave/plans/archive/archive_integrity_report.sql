WITH waveforms AS (
    SELECT record_id, count(*) AS stored_samples, count(*) FILTER (step > 1) AS waveform_holes
    FROM (
        SELECT record_id, sample_index - lag(sample_index) OVER (PARTITION BY record_id ORDER BY sample_index) AS step
        FROM (${stored_samples}))
    GROUP BY ALL),
repeats AS (
    SELECT record_id, count(*) - count(DISTINCT start_index) AS repeated_chunks
    FROM signal_chunks WHERE len(samples) > 0
    GROUP BY ALL),
marks AS (
    SELECT record_id, count(*) AS annotation_count,
        count(*) FILTER (sample_index < 0 OR sample_index >= sig_len) AS outside_marks,
        count(*) FILTER (symbol IS NULL OR symbol NOT IN (SELECT symbol FROM beat_symbols)) AS unlisted_marks,
        count(*) - count(DISTINCT sample_index) AS corrected_marks
    FROM (SELECT DISTINCT * FROM beat_annotations) LEFT JOIN recordings USING (record_id)
    GROUP BY ALL)
SELECT record_id, record_name IS NOT NULL AS has_header,
    coalesce(stored_samples, 0) AS stored_samples, coalesce(waveform_holes, 0) AS waveform_holes,
    coalesce(repeated_chunks, 0) AS repeated_chunks, coalesce(annotation_count, 0) AS annotation_count,
    coalesce(outside_marks, 0) AS outside_marks, coalesce(unlisted_marks, 0) AS unlisted_marks,
    coalesce(corrected_marks, 0) AS corrected_marks
FROM recordings
    FULL JOIN waveforms USING (record_id)
    FULL JOIN repeats USING (record_id)
    FULL JOIN marks USING (record_id)
