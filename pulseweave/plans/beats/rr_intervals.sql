SELECT record_id, sample_index, beat_no, symbol, previous_symbol,
    gap * 1000 / fs AS rr_ms, 60000 / rr_ms AS instant_bpm
FROM (${known_beats})
