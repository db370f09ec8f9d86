WITH windows AS (SELECT *, coalesce(arrhythmia_type, 'UNKNOWN') AS finding FROM (${current_windows}))
SELECT earlier.finding AS from_type, later.finding AS to_type, count(*) AS transition_count,
    count(DISTINCT earlier.patient_id) AS patient_count,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.finding) AS probability
FROM windows earlier JOIN windows later
    ON later.patient_id = earlier.patient_id AND later.window_start = earlier.window_start + INTERVAL 5 SECOND
GROUP BY earlier.finding, later.finding
