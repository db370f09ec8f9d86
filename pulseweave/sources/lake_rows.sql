-- The lake, with its times as plain UTC timestamps.
SELECT * REPLACE (
    window_start AT TIME ZONE 'UTC' AS window_start,
    window_end AT TIME ZONE 'UTC' AS window_end,
    processing_ts AT TIME ZONE 'UTC' AS processing_ts)
FROM window_history
