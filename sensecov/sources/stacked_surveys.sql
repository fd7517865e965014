-- Both survey versions stacked by column name, datestamp read as local time.
SELECT 1 AS wave, id, submitdate, lastpage, startlanguage, seed, startdate,
       CASE WHEN regexp_full_match(datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datestamp, '%Y-%m-%d %H:%M:%S') END AS datestamp,
       participantCode, mood, stress, craving, alone, situation_text,
       NULL::VARCHAR AS company, NULL::INTEGER AS sleep_quality, NULL::VARCHAR AS note
FROM ema_wave1
UNION ALL
SELECT 2 AS wave, id, submitdate, lastpage, startlanguage, seed, startdate,
       CASE WHEN regexp_full_match(datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datestamp, '%Y-%m-%d %H:%M:%S') END AS datestamp,
       participantCode, mood, stress, craving, NULL::VARCHAR AS alone, NULL::VARCHAR AS situation_text,
       company, sleep_quality, note
FROM ema_wave2
