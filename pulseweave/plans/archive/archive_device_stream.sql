WITH rates AS (
    SELECT patient_id, event_time, sample_index, max(sampling_rate) FILTER (sampling_rate > 0) AS rate
    FROM (${typed_samples}) GROUP BY ALL),
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER sent + INTERVAL 600 SECOND
        OR sample_index <= lag(sample_index) OVER sent, true) AS opens
    FROM (${deduplicate_samples}) JOIN rates USING (patient_id, event_time, sample_index)
    WHERE sample_index >= 0
    WINDOW sent AS (PARTITION BY patient_id ORDER BY event_time, sample_index)),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY patient_id ORDER BY event_time, sample_index) AS recording FROM marked)
SELECT patient_id, min(event_time) AS started_at, min(sample_index) AS first_index,
    max(sample_index) - first_index + 1 AS sig_len, coalesce(max(rate), 360) AS fs,
    count(*) AS stored_samples, count(*) FILTER (annotation <> '') AS annotation_count,
    min(channel_0) FILTER (isfinite(channel_0)) AS min_mv, max(channel_0) FILTER (isfinite(channel_0)) AS max_mv
FROM numbered
GROUP BY patient_id, recording
