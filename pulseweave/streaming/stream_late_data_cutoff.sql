WITH windowed AS (${windowed_samples}),
deliveries AS (
    SELECT arrived_at::DATE AS arrival, max(event_time) - INTERVAL 15 SECOND AS watermark FROM windowed GROUP BY ALL),
watermarks AS (
    SELECT arrival, max(watermark) OVER () AS at_end,
        max(watermark) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS on_arrival
    FROM deliveries)
SELECT patient_id, window_start, count(*) AS sample_count, count(*) FILTER (annotation <> '') AS beat_count,
    2::DOUBLE * beat_count AS heart_rate_bpm
FROM windowed JOIN watermarks ON arrival = arrived_at::DATE
WHERE (on_arrival IS NULL OR window_end > on_arrival) AND window_end <= at_end
GROUP BY patient_id, window_start
