WITH figures AS (SELECT * FROM window_metrics)
SELECT metric_id, heart_rate_bpm, rr_std_ms, arrhythmia_type, severity, triggered_rule, confidence, requires_alert
FROM (${rule_verdicts})
