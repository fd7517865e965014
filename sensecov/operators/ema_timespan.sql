-- First and last survey time per raw code.
WITH surveys AS (
    SELECT participantCode,
        CASE WHEN regexp_full_match(datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(datestamp, '%Y-%m-%d %H:%M:%S') END AS ds
    FROM (SELECT participantCode, datestamp FROM ema_wave1 UNION ALL SELECT participantCode, datestamp FROM ema_wave2)
)
SELECT participantCode, min(ds) AS first_ts, max(ds) AS last_ts
FROM surveys WHERE participantCode IS NOT NULL AND ds IS NOT NULL
GROUP BY participantCode
