WITH steps AS (
    SELECT *,
        window_start - lag(window_start) OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start) AS gap
    FROM (${current_windows}) WHERE requires_alert AND arrhythmia_type IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECOND)
        OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start) AS episode
    FROM steps),
episodes AS (
    SELECT patient_id, arrhythmia_type, episode, bool_and(epoch_us(window_start) % 30000000 <> 0) AS missed
    FROM numbered GROUP BY ALL)
SELECT arrhythmia_type, count(*) AS episode_count, count(*) FILTER (missed) AS missed_episodes,
    missed_episodes / episode_count AS missed_share,
    count(DISTINCT patient_id) FILTER (missed) AS affected_patients
FROM episodes
GROUP BY arrhythmia_type
