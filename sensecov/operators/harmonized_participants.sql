-- Accounts with raw code, harmonised code and participant flag.
SELECT
    nickname AS part_code,
    NULLIF(regexp_extract(nickname, '^((MC_|BMC_)[0-9]{4})', 1), '') AS part_code_harm,
    replace(replace(_id, 'ObjectId(', ''), ')', '') AS user_id,
    CASE WHEN nickname IS NULL THEN NULL ELSE regexp_extract(nickname, '^((MC_|BMC_)[0-9]{4})', 1) <> '' END AS is_participant
FROM (SELECT DISTINCT nickname, _id FROM participant)
