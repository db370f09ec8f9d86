WITH figures AS (${window_stats})
SELECT * FROM (${rule_verdicts})
