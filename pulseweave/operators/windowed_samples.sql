-- Each sample once for each of its six windows.
SELECT *, window_start + INTERVAL 30 SECOND AS window_end
FROM (
    SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(5 * unnest(range(6))) AS window_start
    FROM (${typed_samples}))
