WITH combinations AS (
    SELECT *, unnest([100, 150]) AS rr_limit
    FROM (SELECT *, unnest([100, 110, 120]) AS fast_bpm FROM (SELECT unnest([45, 50, 55, 60]) AS slow_bpm))),
windows AS (
    SELECT patient_id, nullif(heart_rate_bpm, 'NaN') AS rate, nullif(rr_std_ms, 'NaN') AS variability,
        list_has_any(string_split(arrhythmia_types, ','), ['V', 'E', 'F', 'A', 'a', 'J', 'S', 'j']) AS ectopic
    FROM (${current_windows}) WHERE beat_count >= 3)
SELECT slow_bpm, fast_bpm, rr_limit, count(patient_id) AS alert_windows,
    count(DISTINCT patient_id) AS alerted_patients,
    (SELECT count(*) FROM windows WHERE ectopic OR rate < 60 OR rate > 100 OR variability > 100)
        - count(*) FILTER (ectopic OR rate < 60 OR rate > 100 OR variability > 100) AS silenced_windows
FROM combinations LEFT JOIN windows ON ectopic OR rate < slow_bpm OR rate > fast_bpm OR variability > rr_limit
GROUP BY slow_bpm, fast_bpm, rr_limit
