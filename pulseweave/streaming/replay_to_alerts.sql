WITH sent AS (${publish_recordings}),
figures AS (
    -- Readings are clipped only so that the squares of the largest doubles do not overflow.
    SELECT patient_id, window_start, count(*) AS sample_count,
        count(*) FILTER (annotation <> '') AS beat_count,
        count(*) FILTER (is_arrhythmia) AS arrhythmia_count,
        2::DOUBLE * beat_count AS heart_rate_bpm,
        coalesce(string_agg(DISTINCT annotation, ',') FILTER (is_arrhythmia), '') AS arrhythmia_types,
        round(100 * stddev_samp(sign(channel_0) * least(abs(channel_0), 1e100)), 2) AS rr_std_ms
    FROM (
        SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(5 * unnest(range(6))) AS window_start
        FROM sent)
    WHERE window_start <= (SELECT max(event_time) - INTERVAL 45 SECOND FROM sent)
    GROUP BY patient_id, window_start)
SELECT * EXCLUDE (arrhythmia_types, rr_std_ms, triggered_rule, confidence), requires_alert::BIGINT AS alert_rows
FROM (${rule_verdicts})
