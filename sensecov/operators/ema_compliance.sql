-- Surveys answered (minus one tutorial), missed and percent missed of 70 per participant.
WITH harmonized AS (
SELECT
    nickname AS part_code,
    NULLIF(regexp_extract(nickname, '^((MC_|BMC_)[0-9]{4})', 1), '') AS part_code_harm,
    replace(replace(_id, 'ObjectId(', ''), ')', '') AS user_id,
    CASE WHEN nickname IS NULL THEN NULL ELSE regexp_extract(nickname, '^((MC_|BMC_)[0-9]{4})', 1) <> '' END AS is_participant
FROM (SELECT DISTINCT nickname, _id FROM participant)
),
surveys AS (
    SELECT participantCode,
        CASE WHEN regexp_full_match(datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(datestamp, '%Y-%m-%d %H:%M:%S') END AS ds
    FROM (SELECT participantCode, datestamp FROM ema_wave1 UNION ALL SELECT participantCode, datestamp FROM ema_wave2)
),
ranked AS (
    SELECT participantCode, ds, row_number() OVER (PARTITION BY participantCode ORDER BY ds) AS rn
    FROM surveys WHERE ds IS NOT NULL AND participantCode IS NOT NULL
),
starts AS (SELECT participantCode, CAST(ds AS DATE) AS start_date FROM ranked WHERE rn = 2),
windows AS (
    SELECT h.part_code, h.part_code_harm, h.user_id, h.is_participant, s.start_date,
           CAST(s.start_date + INTERVAL 27 DAY AS DATE) AS end_date
    FROM harmonized h LEFT JOIN starts s ON h.part_code = s.participantCode
),
codes AS (SELECT DISTINCT part_code_harm, part_code FROM windows WHERE part_code_harm IS NOT NULL),
counted AS (
    SELECT c.part_code_harm, count(s.ds) - 1 AS ema_count
    FROM codes c JOIN surveys s ON s.participantCode = c.part_code GROUP BY c.part_code_harm
)
SELECT part_code_harm, CAST(ema_count AS BIGINT) AS ema_count, CAST(70 - ema_count AS BIGINT) AS ema_missed,
       round((70 - ema_count) * 100.0 / 70, 2)::DOUBLE AS ema_missed_pct
FROM counted
