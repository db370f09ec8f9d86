SELECT window_start::DATE AS window_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    count(DISTINCT patient_id) AS patient_count,
    (sum(sample_count) FILTER (kept))::BIGINT AS sample_total,
    count(*) FILTER (kept AND requires_alert) AS alert_windows
FROM (
    SELECT *, processing_ts = max(processing_ts) OVER (PARTITION BY patient_id, window_start) AS kept
    FROM (${lake_rows}))
GROUP BY ALL
