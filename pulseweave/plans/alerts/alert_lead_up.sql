WITH pairs AS (
    SELECT alert.alert_id, alert.patient_id, alert.window_start, earlier.window_start AS earlier_start,
        earlier.requires_alert, earlier.heart_rate_bpm AS rate, earlier.arrhythmia_type,
        earlier.window_start >= alert.window_start - INTERVAL 300 SECOND AS leads_up
    FROM (${distinct_alerts}) alert LEFT JOIN (${current_windows}) earlier
        ON earlier.patient_id = alert.patient_id AND earlier.window_start < alert.window_start
    WHERE alert.severity = 'Critical')
SELECT alert_id, patient_id, window_start,
    count(*) FILTER (leads_up) AS prior_windows,
    count(*) FILTER (leads_up AND requires_alert) AS prior_alert_windows,
    min(rate) FILTER (leads_up AND isfinite(rate)) AS prior_min_bpm,
    max(rate) FILTER (leads_up AND isfinite(rate)) AS prior_max_bpm,
    max(earlier_start) FILTER (arrhythmia_type = 'Normal') AS last_normal_start
FROM pairs
GROUP BY ALL
