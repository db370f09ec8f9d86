WITH timed AS (
    SELECT record_id, symbol, is_arrhythmia,
        make_timestamp(epoch_us(started_at) + floor(sample_index * 1e6 / fs + 0.5)::BIGINT) AS taken_at,
        CASE WHEN isnan(channel_0) THEN 0 WHEN isfinite(channel_0) THEN channel_0 END AS mv
    FROM (${stored_samples})
        JOIN recordings USING (record_id)
        LEFT JOIN (${final_marks}) USING (record_id, sample_index)
        LEFT JOIN beat_symbols USING (symbol)),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, taken_at) - to_seconds(5 * unnest(range(6))) AS window_start FROM timed),
figures AS (
    SELECT record_id, window_start, count(*) AS sample_count, count(*) FILTER (symbol <> '') AS beat_count,
        2::DOUBLE * beat_count AS heart_rate_bpm, round(100 * stddev_samp(mv), 2) AS rr_std_ms,
        string_agg(symbol, ',') FILTER (is_arrhythmia) AS arrhythmia_types
    FROM windowed GROUP BY record_id, window_start)
SELECT * EXCLUDE (arrhythmia_types, triggered_rule, confidence) FROM (${rule_verdicts})
