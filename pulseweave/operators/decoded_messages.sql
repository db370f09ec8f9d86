-- Every message with its JSON object, if it is one, and its event time, if it has one.
WITH texts AS (
    SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at), try(decode(msg_value)) AS body
    FROM sample_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS payload FROM texts),
stamped AS (
    SELECT *, regexp_extract(json_extract_string(payload, '/timestamp'),
        '^(\d{4}-\d\d-\d\d|\d{8})T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z',
        ['day', 'hour', 'minute', 'second', 'fraction', 'zone']) AS stamp
    FROM objects)
SELECT * EXCLUDE (body, stamp),
    try_cast(format('{}T{}:{:0>2}:{:0>2}.{:0<1}{:Z<1}', regexp_replace(stamp.day, '^(\d{4})(\d\d)', '\1-\2-'),
        stamp.hour, stamp.minute, stamp.second, stamp.fraction, stamp.zone) AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS event_time
FROM stamped
