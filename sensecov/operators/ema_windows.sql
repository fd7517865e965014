-- Runs of consecutive survey days per raw code (gaps and islands).
WITH surveys AS (
    SELECT participantCode,
        CASE WHEN regexp_full_match(datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(datestamp, '%Y-%m-%d %H:%M:%S') END AS ds
    FROM (SELECT participantCode, datestamp FROM ema_wave1 UNION ALL SELECT participantCode, datestamp FROM ema_wave2)
),
days AS (SELECT DISTINCT participantCode, CAST(ds AS DATE) AS day FROM surveys WHERE participantCode IS NOT NULL AND ds IS NOT NULL),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY participantCode ORDER BY day) AS INTEGER) AS grp FROM days)
SELECT participantCode, min(day) AS first_day, max(day) AS last_day FROM numbered GROUP BY participantCode, grp
