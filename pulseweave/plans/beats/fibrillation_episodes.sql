WITH sinus AS (
    SELECT * FROM (${known_beats})
    WHERE symbol IN ('N', 'L', 'R') AND previous_symbol IN ('N', 'L', 'R') AND gap <= 2 * fs),
irregular AS (
    SELECT later.record_id, later.patient_id, later.fs, floor(later.sample_index / (30 * later.fs))::BIGINT AS segment,
        count(*) AS steps, count(*) FILTER (abs(later.gap - earlier.gap) * 10 > earlier.gap) AS jumps,
        sum(later.gap) AS total
    FROM sinus later JOIN sinus earlier ON earlier.record_id = later.record_id AND earlier.beat_no = later.beat_no - 1
    GROUP BY ALL
    HAVING steps >= 10 AND jumps * 5 >= steps * 2)
SELECT record_id, patient_id, min(segment) * 30 AS start_s, (max(segment) + 1) * 30 AS end_s,
    60 * fs * sum(steps) / sum(total) AS mean_bpm, sum(jumps) / sum(steps) AS jump_share
FROM (SELECT *, segment - row_number() OVER (PARTITION BY record_id ORDER BY segment) AS run FROM irregular)
GROUP BY record_id, patient_id, fs, run
