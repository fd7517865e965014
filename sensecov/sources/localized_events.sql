-- Envelope epochs as instants (rounded to the microsecond), Zurich wall-clock times and days.
WITH epochs AS (
    SELECT source_file, rowid, 'ios' AS os, event_time AS epoch FROM ios_log
    UNION ALL
    SELECT source_file, rowid, 'android' AS os, "timestamp" AS epoch FROM android_log
),
instants AS (
    SELECT source_file, rowid, os, make_timestamp(CAST(round(epoch * 1000000) AS BIGINT)) AS ts FROM epochs
)
SELECT source_file, rowid, os, ts,
       timezone('Europe/Zurich', timezone('UTC', ts)) AS local_ts,
       CAST(timezone('Europe/Zurich', timezone('UTC', ts)) AS DATE) AS local_day
FROM instants
