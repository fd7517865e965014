-- One DEVICE_INFO row per Android log file.
SELECT source_file,
       NULLIF(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_([^.]*)', 1), '') AS user_id,
       NULL::VARCHAR AS device_id, 'android' AS os, NULL::VARCHAR AS name, NULL::VARCHAR AS bundle,
       NULL::VARCHAR AS version, NULL::VARCHAR AS producttype, NULL::VARCHAR AS operatingsystemversion,
       NULL::TIMESTAMP AS start_time
FROM (SELECT DISTINCT source_file FROM android_log)
