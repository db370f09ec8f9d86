WITH kept AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(5 * unnest(range(6))) AS window_start
    FROM (${sample_lags}) WHERE patient_id IS NOT NULL AND own_lag <= 15000000)
SELECT patient_id, window_start, count(*) AS sample_count, count(*) FILTER (annotation <> '') AS beat_count,
    2::DOUBLE * beat_count AS heart_rate_bpm
FROM kept
GROUP BY patient_id, window_start
QUALIFY window_start + INTERVAL 45 SECOND <= max(max(event_time)) OVER (PARTITION BY patient_id)
