WITH alerts AS (${alert_rows}), dates AS (SELECT unnest([DATE '2026-02-27', DATE '2026-02-28']) AS report_date)
SELECT * FROM (${reports_for_dates})
UNION ALL BY NAME
SELECT * EXCLUDE (summary_id, generated_at) FROM daily_reports ANTI JOIN dates USING (report_date)
