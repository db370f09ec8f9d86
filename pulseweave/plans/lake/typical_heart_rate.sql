WITH RECURSIVE remaining AS (
    SELECT patient_id, heart_rate_bpm AS rate, 0 AS pass
    FROM (${current_windows}) WHERE beat_count >= 3 AND isfinite(heart_rate_bpm)
    UNION ALL
    SELECT patient_id, rate, pass + 1
    FROM (
        SELECT *, abs(rate - avg(rate) OVER w) > 2.5 * stddev_samp(rate) OVER w + 0.000001 AS outlying
        FROM remaining WINDOW w AS (PARTITION BY patient_id))
    QUALIFY bool_or(outlying) OVER (PARTITION BY patient_id) AND NOT outlying)
SELECT patient_id, max(count(*)) OVER w AS window_count, count(*) AS kept_windows, pass AS rounds,
    avg(rate) AS typical_bpm, stddev_samp(rate) AS spread_bpm
FROM remaining
GROUP BY patient_id, pass
WINDOW w AS (PARTITION BY patient_id)
QUALIFY pass = max(pass) OVER w
