WITH steps AS (
    SELECT msg_key, arrived_at AT TIME ZONE 'UTC' AS seen,
        seen - lag(seen) OVER (PARTITION BY msg_key ORDER BY seen) AS gap
    FROM sample_messages WHERE msg_key IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY msg_key ORDER BY seen) AS run FROM steps)
SELECT msg_key, max(seen) AS last_seen, max(seen) + INTERVAL 60 SECOND AS alarm_at, count(*) AS messages_before
FROM numbered
GROUP BY msg_key, run
QUALIFY alarm_at < max(last_seen) OVER ()
