SELECT window_start::DATE AS report_date,
    count(*) FILTER (hour(processing_ts) <> 0) AS direct_alerts,
    count(*) FILTER (hour(processing_ts) = 0) AS replayed_alerts,
    count(DISTINCT patient_id) AS patient_count
FROM (${lake_rows})
WHERE patient_id IS NOT NULL AND requires_alert
GROUP BY ALL
