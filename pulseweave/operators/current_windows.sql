-- The last written version of each window of a known patient, and whether its rate can be trusted.
SELECT *, sample_count >= 9720 AND beat_count >= 3 AND isfinite(heart_rate_bpm) AS usable
FROM (${lake_rows})
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, window_start ORDER BY processing_ts DESC) = 1
