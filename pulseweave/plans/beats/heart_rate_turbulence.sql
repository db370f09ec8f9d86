WITH beats AS (${known_beats}),
around AS (
    SELECT record_id, fs, beat, list(gap ORDER BY place) AS gaps
    FROM (SELECT record_id, beat_no AS beat, place, beat_no + place AS beat_no
        FROM beats, range(-2, 17) places(place) WHERE symbol = 'V')
        JOIN beats USING (record_id, beat_no)
    WHERE place IN (0, 1) OR (symbol IN ('N', 'L', 'R') AND previous_symbol IN ('N', 'L', 'R')
        AND gap * 1000 BETWEEN 300 * fs AND 2000 * fs)
    GROUP BY ALL
    HAVING count(*) = 19),
isolated AS (
    SELECT *, (gaps[5] + gaps[6]) / (gaps[1] + gaps[2]) - 1 AS change FROM around
    WHERE gaps[3] * 10 <= (gaps[1] + gaps[2]) * 4 AND gaps[4] * 10 >= (gaps[1] + gaps[2]) * 6 AND gaps[4] <= 4 * fs
        AND list_max([abs(gaps[i + 1] - gaps[i]) FOR i IN [1] || range(5, 19)]) * 5 <= fs
        AND list_max([abs(2 * gap - gaps[1] - gaps[2]) FOR gap IN gaps[:2] || gaps[5:]]) * 5 <= gaps[1] + gaps[2]),
slopes AS (
    SELECT record_id, fs, opening,
        avg(2 * (gaps[opening + 4] - gaps[opening]) + gaps[opening + 3] - gaps[opening + 1]) / 10 * 1000 / fs AS slope
    FROM isolated, range(5, 16) openings(opening)
    GROUP BY record_id, fs, opening)
SELECT *, if(premature_beats >= 5, (onset_percent >= 0)::INTEGER + (slope_ms <= 2.5)::INTEGER, NULL) AS risk_class
FROM (SELECT record_id, count(*) AS premature_beats, avg(change * 100) AS onset_percent FROM isolated GROUP BY ALL)
    JOIN (SELECT record_id, max(slope) AS slope_ms FROM slopes GROUP BY ALL) USING (record_id)
