-- Group-to-admin link of admins who are known users.
WITH p AS (
    SELECT DISTINCT id AS group_id, admin_id AS user_id
    FROM chat_groups
    WHERE id IN (SELECT id FROM chat_groups) AND admin_id IN (SELECT id FROM chat_users)
)
SELECT (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_l_admin_id,
       (('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       (('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_user_id,
       group_id, user_id,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM p
