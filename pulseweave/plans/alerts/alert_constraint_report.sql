WITH checks AS (
    SELECT unnest(['required', 'length', 'type', 'severity', 'window', 'confidence', 'counts', 'repeated'])
        AS check_name),
judged AS (
    SELECT alert_id,
        patient_id IS NULL OR window_start IS NULL OR window_end IS NULL OR arrhythmia_type IS NULL
            OR severity IS NULL OR triggered_rule IS NULL AS "required",
        length(patient_id) > 20 OR length(severity) > 20 OR length(arrhythmia_type) > 60
            OR length(triggered_rule) > 150 AS "length",
        arrhythmia_type NOT IN ('Normal', 'Bradycardia', 'Tachycardia', 'Possible_AFib',
            'Ventricular_Premature_Contraction', 'Atrial_Premature_Beat', 'Poor_Signal_Quality') AS "type",
        severity NOT IN ('Low', 'Medium', 'High', 'Critical') AS "severity",
        window_end <> window_start + INTERVAL 30 SECOND AS "window",
        confidence < 0 OR confidence > 1 OR isnan(confidence) AS "confidence",
        beat_count < 0 OR arrhythmia_count < 0 AS "counts",
        alert_id > min(alert_id) OVER (PARTITION BY patient_id, window_start) AS "repeated"
    FROM (${alert_rows})),
outcomes AS (UNPIVOT judged ON COLUMNS(* EXCLUDE (alert_id)) INTO NAME failed_check VALUE failed)
SELECT check_name, count(alert_id) AS violations, min(alert_id) AS first_alert_id
FROM checks LEFT JOIN outcomes ON failed AND failed_check = check_name
GROUP BY ALL
