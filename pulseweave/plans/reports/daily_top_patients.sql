SELECT report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY count(*) DESC, patient_id))::INTEGER AS place,
    patient_id, count(*) AS alert_count, count(*) FILTER (severity = 'Critical') AS critical_count
FROM (SELECT *, window_start::DATE AS report_date FROM (${alert_rows}))
WHERE severity IN ('Critical', 'High')
GROUP BY report_date, patient_id
QUALIFY place <= 10
