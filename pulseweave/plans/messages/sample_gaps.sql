WITH moments AS (
    SELECT patient_id, event_time AS gap_start, coalesce(max(sampling_rate) FILTER (sampling_rate > 0), 360) AS rate
    FROM (${typed_samples}) WHERE patient_id IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lead(gap_start) OVER (PARTITION BY patient_id ORDER BY gap_start) AS gap_end FROM moments),
gaps AS (SELECT *, (epoch_us(gap_end) - epoch_us(gap_start))::HUGEINT AS micros FROM steps)
SELECT patient_id, gap_start, gap_end, micros / 1e6 AS gap_seconds,
    ((micros * rate + 500000) // 1000000 - 1)::BIGINT AS missing_samples
FROM gaps
WHERE micros * rate > 1500000 AND micros <= 600000000
