-- The rows of a relation named figures, each with the verdict of its first matching rule.
WITH verdicts(rule, arrhythmia_type, severity, triggered_rule, confidence, requires_alert) AS (VALUES
    (1, 'Poor_Signal_Quality', 'Low', 'insufficient_beats_for_analysis', 0.3::DOUBLE, false),
    (2, 'Ventricular_Premature_Contraction', 'High', 'annotation_ventricular_ectopic_V_E_F', 0.95, true),
    (3, 'Atrial_Premature_Beat', 'Medium', 'annotation_atrial_ectopic_A_a_J_S', 0.9, true),
    (4, 'Bradycardia', 'Critical', 'hr_below_40.0_bpm_severe', 0.85, true),
    (5, 'Bradycardia', 'Medium', 'hr_below_60.0_bpm', 0.8, true),
    (6, 'Tachycardia', 'Critical', 'hr_above_150.0_bpm_severe', 0.85, true),
    (7, 'Tachycardia', 'Medium', 'hr_above_100.0_bpm', 0.8, true),
    (8, 'Possible_AFib', 'High', 'rr_sdnn_above_100.0ms_high', 0.65, true),
    (9, 'Possible_AFib', 'Medium', 'rr_sdnn_above_50.0ms', 0.55, false),
    (10, 'Normal', 'Low', 'all_thresholds_within_normal_range', 0.9, false))
SELECT figures.*, verdicts.* EXCLUDE (rule)
FROM figures JOIN verdicts ON rule = list_position([
    coalesce(beat_count, 0) < 3,
    list_has_any(string_split(arrhythmia_types, ','), ['V', 'E', 'F']),
    list_has_any(string_split(arrhythmia_types, ','), ['A', 'a', 'J', 'S', 'j']),
    heart_rate_bpm < 40,
    heart_rate_bpm < 60,
    heart_rate_bpm > 150 AND NOT isnan(heart_rate_bpm),
    heart_rate_bpm > 100 AND NOT isnan(heart_rate_bpm),
    rr_std_ms > 100 AND NOT isnan(rr_std_ms),
    rr_std_ms > 50 AND NOT isnan(rr_std_ms),
    true], true)
