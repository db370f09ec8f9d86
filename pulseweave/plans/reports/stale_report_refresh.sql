SELECT alert.window_start::DATE AS report_date,
    CASE WHEN generated_at IS NULL THEN 'never_reported' ELSE 'late_alerts' END AS reason,
    count(*) FILTER (epoch_us(created_at) > epoch_us(generated_at)) AS late_alerts,
    report.total_alerts AS stored_total, count(*)::INTEGER AS total_alerts
FROM (${alert_rows}) alert LEFT JOIN daily_reports report ON report.report_date = alert.window_start::DATE
GROUP BY ALL
HAVING reason = 'never_reported' OR late_alerts > 0
