-- Group name satellite, one row per group row.
SELECT (('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       id AS group_id,
       group_name,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM chat_groups
WHERE id IS NOT NULL
