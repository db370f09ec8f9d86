WITH due AS (SELECT * FROM (${current_windows}) WHERE requires_alert),
kept AS (
    SELECT patient_id, window_start, count(*) AS copies, max(alert_id) AS last_alert_id,
        arg_max(arrhythmia_type, alert_id) AS last_type, arg_max(severity, alert_id) AS last_severity
    FROM (${alert_rows}) GROUP BY ALL)
SELECT patient_id, window_start,
    CASE WHEN copies IS NULL THEN 'lost'
        WHEN requires_alert IS NULL THEN 'unexpected'
        WHEN last_type IS DISTINCT FROM arrhythmia_type OR last_severity IS DISTINCT FROM severity THEN 'different'
        WHEN copies > 1 THEN 'repeated' END AS problem,
    coalesce(copies, 0) AS alert_rows, last_alert_id
FROM due FULL JOIN kept USING (patient_id, window_start)
WHERE problem IS NOT NULL
