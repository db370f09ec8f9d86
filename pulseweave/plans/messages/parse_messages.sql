SELECT * EXCLUDE (arrived_at) FROM (${typed_samples})
