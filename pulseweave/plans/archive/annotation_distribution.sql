SELECT symbol, coalesce(short_label, symbol) AS label, count(*) AS annotation_count,
    count(DISTINCT record_id) AS record_count,
    (row_number() OVER (ORDER BY count(*) DESC, symbol))::INTEGER AS place, place <= 12 AS charted
FROM (SELECT DISTINCT * FROM beat_annotations) LEFT JOIN beat_symbols USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY symbol, short_label
