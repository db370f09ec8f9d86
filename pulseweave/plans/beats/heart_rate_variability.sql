WITH normal AS (
    SELECT record_id, beat_no, fs, gap, floor(sample_index / (300 * fs))::BIGINT AS segment
    FROM (${known_beats})
    WHERE symbol IN ('N', 'L', 'R') AND previous_symbol IN ('N', 'L', 'R')
        AND gap * 1000 BETWEEN 300 * fs AND 2000 * fs),
stepped AS (
    SELECT later.*, abs(later.gap - earlier.gap) AS step
    FROM normal later LEFT JOIN normal earlier
        ON (earlier.record_id, earlier.segment, earlier.beat_no) = (later.record_id, later.segment, later.beat_no - 1))
SELECT record_id, segment, count(*) AS nn_count,
    avg(gap * 1000 / fs) AS mean_nn_ms, stddev_samp(gap * 1000 / fs) AS sdnn_ms,
    sqrt(avg((step * 1000 / fs) ^ 2)) AS rmssd_ms, avg((step * 1000 > 50 * fs)::INTEGER) AS pnn50
FROM stepped
GROUP BY ALL
