-- The last annotation of each annotated sample.
SELECT record_id, sample_index, symbol FROM beat_annotations
QUALIFY row_number() OVER (PARTITION BY record_id, sample_index ORDER BY ann_seq DESC) = 1
