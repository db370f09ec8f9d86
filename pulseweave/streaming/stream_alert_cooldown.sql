WITH RECURSIVE ordered AS (
    SELECT alert_id, patient_id, arrhythmia_type, window_start, severity,
        row_number() OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start, alert_id) AS place
    FROM (${alert_rows})),
notified AS (
    SELECT *, 0::BIGINT AS held_before FROM ordered WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - notified.place - 1
    FROM notified JOIN ordered later USING (patient_id, arrhythmia_type)
    WHERE later.window_start >= notified.window_start + INTERVAL 300 SECOND
    QUALIFY row_number() OVER (PARTITION BY notified.alert_id ORDER BY later.place) = 1)
SELECT * EXCLUDE (place) FROM notified
