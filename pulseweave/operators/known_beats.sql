-- The beats of known recordings, with their headers.
SELECT * FROM (${all_beats}) JOIN recordings USING (record_id)
