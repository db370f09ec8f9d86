WITH cases AS (
    SELECT record_id, rhythm_label = 'fibrillation' AS positive, stddev_samp(gap * 1000 / fs) AS sd_ms
    FROM (${known_beats}) WHERE gap <= 2 * fs AND rhythm_label IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 10),
counts AS (
    SELECT threshold_ms,
        count(*) FILTER (sd_ms > threshold_ms AND positive) AS true_positives,
        count(*) FILTER (sd_ms > threshold_ms AND NOT positive) AS false_positives,
        count(*) FILTER (sd_ms <= threshold_ms AND positive) AS false_negatives,
        count(*) FILTER (sd_ms <= threshold_ms AND NOT positive) AS true_negatives
    FROM (SELECT unnest(generate_series(10, 300, 10))::INTEGER AS threshold_ms) LEFT JOIN cases ON true
    GROUP BY threshold_ms)
SELECT *, row_number() OVER (ORDER BY
    round(true_positives / greatest(true_positives + false_negatives, 1)
        + true_negatives / greatest(true_negatives + false_positives, 1), 12) DESC, threshold_ms) = 1 AS chosen
FROM counts
