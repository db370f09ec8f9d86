-- The daily report of a relation named alerts for each date of one named dates.
WITH dated AS (SELECT *, window_start::DATE AS report_date FROM alerts),
leaders AS (
    SELECT report_date, patient_id AS leader FROM dated WHERE severity IN ('Critical', 'High')
    GROUP BY report_date, patient_id
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY count(*) DESC, patient_id) = 1)
SELECT report_date, count(patient_id)::INTEGER AS total_alerts,
    count(*) FILTER (severity = 'Critical')::INTEGER AS critical_alerts,
    count(*) FILTER (severity = 'High')::INTEGER AS high_alerts,
    count(*) FILTER (severity = 'Medium')::INTEGER AS medium_alerts,
    count(DISTINCT patient_id)::INTEGER AS unique_patients,
    count(*) FILTER (arrhythmia_type = 'Bradycardia')::INTEGER AS bradycardia_count,
    count(*) FILTER (arrhythmia_type = 'Tachycardia')::INTEGER AS tachycardia_count,
    count(*) FILTER (arrhythmia_type = 'Possible_AFib')::INTEGER AS afib_count,
    count(*) FILTER (arrhythmia_type = 'Ventricular_Premature_Contraction')::INTEGER AS vpc_count,
    count(*) FILTER (arrhythmia_type = 'Atrial_Premature_Beat')::INTEGER AS apc_count,
    coalesce(leader, 'None') AS top_patient
FROM dates LEFT JOIN dated USING (report_date) LEFT JOIN leaders USING (report_date)
GROUP BY ALL
