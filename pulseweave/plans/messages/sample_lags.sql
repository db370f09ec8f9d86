-- Each sample with how many microseconds it is behind all earlier arrivals, and behind those of its patient.
SELECT *,
    greatest(max(epoch_us(event_time)) OVER everyone - epoch_us(event_time), 0) AS shared_lag,
    greatest(max(epoch_us(event_time)) OVER patient - epoch_us(event_time), 0) AS own_lag
FROM (${typed_samples})
WINDOW everyone AS (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    patient AS (
        PARTITION BY patient_id ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
