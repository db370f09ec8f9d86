WITH alerts AS (${alert_rows}),
dates AS (
    SELECT unnest(generate_series(min(window_start)::DATE, max(window_start)::DATE, INTERVAL 1 DAY))::DATE
        AS report_date
    FROM alerts)
SELECT * FROM (${reports_for_dates})
