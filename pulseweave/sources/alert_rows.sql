-- The alert table, with its times as plain UTC timestamps.
SELECT * REPLACE (
    window_start AT TIME ZONE 'UTC' AS window_start,
    window_end AT TIME ZONE 'UTC' AS window_end,
    created_at AT TIME ZONE 'UTC' AS created_at)
FROM alert_log
