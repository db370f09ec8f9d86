-- The beats of every record id, numbered, each with the distance from the beat before and its symbol.
SELECT record_id, sample_index, symbol,
    row_number() OVER w AS beat_no,
    lag(symbol) OVER w AS previous_symbol,
    sample_index - lag(sample_index) OVER w AS gap
FROM (${final_marks}) JOIN beat_symbols USING (symbol)
WHERE is_beat
WINDOW w AS (PARTITION BY record_id ORDER BY sample_index)
