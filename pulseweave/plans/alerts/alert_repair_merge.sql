WITH windows AS (
    SELECT patient_id, window_start,
        struct_pack(arrhythmia_type, severity, triggered_rule, heart_rate_bpm, confidence) AS due
    FROM (${current_windows}) WHERE requires_alert),
alerts AS (
    SELECT patient_id, window_start, alert_id,
        struct_pack(arrhythmia_type, severity, triggered_rule, heart_rate_bpm, confidence) AS kept
    FROM (${distinct_alerts}))
SELECT patient_id, window_start,
    CASE WHEN kept IS NULL THEN 'inserted' WHEN due IS NULL THEN 'unmatched'
        WHEN due IS DISTINCT FROM kept THEN 'updated' ELSE 'kept' END AS action,
    alert_id AS source_alert_id, unnest(coalesce(due, kept))
FROM windows FULL JOIN alerts USING (patient_id, window_start)
