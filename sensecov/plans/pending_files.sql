-- Log files without an 'ok' entry in the earlier run's history.
WITH files AS (
    SELECT DISTINCT source_file, 'ios' AS os FROM ios_log
    UNION
    SELECT DISTINCT source_file, 'android' AS os FROM android_log
)
SELECT f.source_file, f.os FROM files f
WHERE NOT EXISTS (SELECT 1 FROM ingest_history h WHERE h.source_file = f.source_file AND h.status = 'ok')
