SELECT device_id, arrived_at::DATE AS arrival_date, count(*) AS sample_count,
    count(*) FILTER (delay > 15) AS delayed_samples, min(delay) AS min_delay_s, max(delay) AS max_delay_s,
    CASE WHEN min_delay_s < -1 THEN 'ahead' WHEN min_delay_s > 15 THEN 'behind' ELSE 'in_step' END AS clock
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay FROM (${typed_samples}))
GROUP BY device_id, arrival_date
