WITH own AS (SELECT record_id FROM recordings WHERE patient_id = 'P777'),
own_long AS (SELECT record_id FROM long_recordings WHERE patient_id = 'P777'),
counts(table_name, rows_before, rows_removed, rows_changed) AS (
    SELECT 'sample_messages', count(*), count(*) FILTER (msg_key = 'P777' OR (payload ->> '/patient_id') = 'P777'), 0
    FROM (${decoded_messages})
    UNION ALL SELECT 'daily_reports', count(*), 0, count(*) FILTER (top_patient = 'P777') FROM daily_reports
    UNION ALL SELECT 'window_history', count(*), count(*) FILTER (patient_id = 'P777'), 0 FROM window_history
    UNION ALL SELECT 'window_metrics', count(*), count(*) FILTER (patient_id = 'P777'), 0 FROM window_metrics
    UNION ALL SELECT 'alert_log', count(*), count(*) FILTER (patient_id = 'P777'), 0 FROM alert_log
    UNION ALL SELECT 'recordings', count(*), count(*) FILTER (patient_id = 'P777'), 0 FROM recordings
    UNION ALL SELECT 'long_recordings', count(*), count(*) FILTER (patient_id = 'P777'), 0 FROM long_recordings
    UNION ALL SELECT 'signal_chunks', count(*), count(*) FILTER (record_id IN (FROM own)), 0 FROM signal_chunks
    UNION ALL SELECT 'beat_annotations', count(*), count(*) FILTER (record_id IN (FROM own)), 0 FROM beat_annotations
    UNION ALL SELECT 'long_annotations', count(*), count(*) FILTER (record_id IN (FROM own_long)), 0
    FROM long_annotations
    UNION ALL SELECT 'rhythm_changes', count(*), count(*) FILTER (record_id IN (FROM own_long)), 0 FROM rhythm_changes)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
