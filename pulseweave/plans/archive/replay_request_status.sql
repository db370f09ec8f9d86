WITH counts AS (SELECT request_id, count(*) AS samples FROM (${requested_samples}) GROUP BY ALL),
planned AS (
    SELECT request_id, record_name, record_id, coalesce(samples, 0) AS stored_samples,
        if(record_id IS NULL, 0, greatest(least(sig_len, nullif(coalesce(max_samples, 36000), 0)), 0))
            AS planned_samples
    FROM replay_requests LEFT JOIN recordings USING (record_name) LEFT JOIN counts USING (request_id))
SELECT request_id, record_name, record_id,
    CASE WHEN record_id IS NULL THEN 'not_found' WHEN stored_samples = 0 THEN 'no_signal'
        WHEN stored_samples < planned_samples THEN 'partial' ELSE 'ready' END AS status,
    planned_samples, stored_samples
FROM planned
