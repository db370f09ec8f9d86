WITH RECURSIVE placed AS (
    SELECT record_id, fs, sample_index, gap, '' AS stretch FROM (${known_beats}) WHERE gap <= 2 * fs
    UNION ALL (
        WITH sums AS (
            SELECT *, count(*) OVER whole AS n, sum(gap) OVER whole AS total,
                count(*) OVER so_far AS k, sum(gap) OVER so_far AS subtotal
            FROM placed
            WINDOW whole AS (PARTITION BY record_id, stretch),
                so_far AS (PARTITION BY record_id, stretch ORDER BY sample_index)),
        gains AS (
            SELECT *, if(k >= 30 AND n - k >= 30, (subtotal * n - total * k) ^ 2 / (n * k * (n - k)), 0) AS gain
            FROM sums)
        SELECT record_id, fs, sample_index, gap, stretch || if(k <= first_value(k) OVER best, 'L', 'R')
        FROM gains
        WINDOW best AS (PARTITION BY record_id, stretch ORDER BY gain DESC, k)
        QUALIFY first_value(gain) OVER best > 0.25 * fs * fs))
SELECT record_id, min(sample_index - gap) AS first_index, max(sample_index) AS last_index,
    count(*) AS interval_count, 60 / avg(gap / fs) AS mean_bpm
FROM (SELECT record_id, fs, sample_index, gap, max(stretch) AS stretch FROM placed GROUP BY ALL)
GROUP BY record_id, stretch
