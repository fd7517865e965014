-- Both log layouts as one envelope table.
SELECT source_file, rowid AS row_idx, 'ios' AS os, user_id, device_id, event_id, event_time AS epoch_s, event_data AS data
FROM ios_log
UNION ALL
SELECT source_file, rowid AS row_idx, 'android' AS os,
       NULLIF(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_([^.]*)', 1), '') AS user_id,
       NULL::VARCHAR AS device_id, data_type AS event_id, "timestamp" AS epoch_s, data
FROM android_log
