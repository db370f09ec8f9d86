SELECT report_date, COLUMNS('_alerts|unique_patients')::BIGINT
FROM (${daily_report_backfill})
WHERE total_alerts > 0
