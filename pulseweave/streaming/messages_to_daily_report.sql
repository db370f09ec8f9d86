WITH alerts AS (${stream_alert_delivery}),
dates AS (
    SELECT unnest(generate_series(min(arrival), max(arrival), INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival FROM sample_messages))
SELECT * FROM (${reports_for_dates})
