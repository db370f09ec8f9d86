SELECT record_id, sample_index - gap AS from_index, sample_index AS to_index, patient_id, gap / fs AS pause_s,
    EXISTS (
        SELECT 1 FROM beat_annotations mark
        WHERE mark.record_id = beat.record_id AND mark.symbol = '~'
            AND mark.sample_index > beat.sample_index - beat.gap AND mark.sample_index < beat.sample_index) AS noisy
FROM (${known_beats}) beat
WHERE gap > 2 * fs
