-- Every stored sample once.
SELECT record_id, start_index + generate_subscripts(samples, 1) - 1 AS sample_index,
    unnest(samples, recursive := true)
FROM (SELECT DISTINCT ON (record_id, start_index) * FROM signal_chunks)
