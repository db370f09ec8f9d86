WITH steps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY patient_id ORDER BY event_time) AS gap
    FROM (${typed_samples})),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECOND) OVER (PARTITION BY patient_id ORDER BY event_time) AS run
    FROM steps)
SELECT patient_id, min(event_time) AS first_sample, max(event_time) AS last_sample, count(*) AS sample_count,
    count(*) FILTER (annotation <> '') AS beat_count, count(*) FILTER (is_arrhythmia) AS arrhythmia_count
FROM numbered
GROUP BY patient_id, run
QUALIFY last_sample + INTERVAL 45 SECOND <= max(last_sample) OVER ()
