WITH windows AS (${newest_windows}), alerts AS (${latest_alerts})
SELECT *, (SELECT coalesce(strftime(max(window_start), '%H:%M:%S'), '—') FROM windows) AS last_window
FROM (
    SELECT 'kpi' AS panel, 'windows' AS item, count(*) AS amount FROM windows
    UNION ALL SELECT 'kpi', 'patients', count(DISTINCT patient_id) FROM windows
    UNION ALL SELECT 'kpi', 'alerts', count(*) FROM alerts
    UNION ALL SELECT 'kpi', 'critical', count(*) FROM alerts WHERE severity = 'Critical'
    UNION ALL SELECT 'type', arrhythmia_type, count(*) FROM windows WHERE arrhythmia_type IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'severity', severity, count(*) FROM alerts GROUP BY 2)
