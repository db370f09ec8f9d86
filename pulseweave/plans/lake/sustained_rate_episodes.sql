WITH abnormal AS (
    SELECT *, CASE WHEN heart_rate_bpm < 60 THEN 'Bradycardia' ELSE 'Tachycardia' END AS kind
    FROM (${current_windows}) WHERE usable AND heart_rate_bpm NOT BETWEEN 60 AND 100),
steps AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY patient_id, kind ORDER BY window_start) AS gap
    FROM abnormal),
numbered AS (
    SELECT *, count(*) FILTER (gap <> INTERVAL 5 SECOND)
        OVER (PARTITION BY patient_id, kind ORDER BY window_start) AS episode
    FROM steps)
SELECT patient_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 30 SECOND AS episode_end,
    kind, count(*) AS window_count,
    CASE kind WHEN 'Bradycardia' THEN min(heart_rate_bpm) ELSE max(heart_rate_bpm) END AS extreme_bpm,
    extreme_bpm NOT BETWEEN 40 AND 150 AS severe
FROM numbered
GROUP BY patient_id, kind, episode
HAVING count(*) >= 7
