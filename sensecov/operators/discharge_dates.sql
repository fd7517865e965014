-- Discharge date per '$endOfRehaDay' variable row, read as day.month.year.
SELECT _id,
       replace(replace(participant, 'ObjectId(', ''), ')', '') AS user_id,
       CASE WHEN regexp_full_match(value, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN
           try_cast(regexp_extract(value, '\.([0-9]{4})$', 1) || '-' ||
                    lpad(regexp_extract(value, '^[0-9]+\.([0-9]+)\.', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(value, '^([0-9]+)\.', 1), 2, '0') AS DATE)
       END AS ema_start
FROM participant_variable
WHERE name = '$endOfRehaDay'
