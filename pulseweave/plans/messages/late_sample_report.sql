SELECT patient_id, count(*) AS sample_count,
    count(*) FILTER (shared_lag > 15000000) AS late_shared,
    count(*) FILTER (own_lag > 15000000) AS late_own,
    max(shared_lag) / 1e6 AS max_shared_lag_s
FROM (${sample_lags})
GROUP BY ALL
