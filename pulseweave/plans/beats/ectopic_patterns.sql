WITH links AS (
    SELECT record_id, sample_index, lag(sample_index) OVER w AS from_index,
        beat_no - lag(beat_no) OVER w AS distance, row_number() OVER w AS link_no
    FROM (${all_beats}) WHERE symbol = 'V'
    WINDOW w AS (PARTITION BY record_id ORDER BY sample_index)),
chained AS (
    SELECT *, link_no - row_number() OVER (PARTITION BY record_id, distance ORDER BY link_no) AS stretch
    FROM links WHERE distance IN (2, 3))
SELECT record_id, min(from_index) AS first_index, max(sample_index) AS last_index,
    if(distance = 2, 'bigeminy', 'trigeminy') AS pattern, count(*) + 1 AS ectopic_beats
FROM chained
GROUP BY record_id, distance, stretch
HAVING count(*) >= 2
