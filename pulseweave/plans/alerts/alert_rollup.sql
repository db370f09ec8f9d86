SELECT report_date, arrhythmia_type, severity, count(*) AS alert_count,
    count(DISTINCT (patient_id, window_start)) AS window_count, count(DISTINCT patient_id) AS patient_count
FROM (SELECT *, window_start::DATE AS report_date FROM (${alert_rows}))
GROUP BY CUBE (report_date, arrhythmia_type, severity)
HAVING count(*) > 0
