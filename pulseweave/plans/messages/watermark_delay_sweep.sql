WITH delays AS (SELECT unnest([0, 5, 15, 30, 60, 300, 3600]) AS delay_s),
clocked AS (
    SELECT patient_id, time_bucket(INTERVAL 5 SECOND, event_time) AS last_window_start,
        max(event_time) OVER (
            ORDER BY epoch_us(time_bucket(INTERVAL 10 SECOND, arrived_at))
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM (${typed_samples}))
SELECT delay_s, count(clock) AS affected_samples,
    count(*) FILTER (last_window_start + INTERVAL 30 SECOND <= clock - to_seconds(delay_s)) AS dropped_samples,
    count(DISTINCT patient_id) AS affected_patients
FROM delays LEFT JOIN clocked ON last_window_start + INTERVAL 5 SECOND <= clock - to_seconds(delay_s)
GROUP BY delay_s
