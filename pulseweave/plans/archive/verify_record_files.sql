WITH files AS (SELECT file_name, round_even(size_bytes / 1024, 1) AS kb FROM raw_files)
SELECT record_id, record_name, dat.kb + hea.kb + atr.kb IS NOT NULL AS complete,
    concat_ws(',', if(dat.kb IS NULL, 'dat', NULL), if(hea.kb IS NULL, 'hea', NULL), if(atr.kb IS NULL, 'atr', NULL))
        AS missing,
    dat.kb AS dat_kb, hea.kb AS hea_kb, atr.kb AS atr_kb
FROM recordings
    LEFT JOIN files dat ON dat.file_name = record_name || '.dat'
    LEFT JOIN files hea ON hea.file_name = record_name || '.hea'
    LEFT JOIN files atr ON atr.file_name = record_name || '.atr'
