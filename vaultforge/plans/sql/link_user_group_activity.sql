-- User-to-group link of every known pair with a logged event.
WITH p AS (
    SELECT DISTINCT user_id AS user_id, group_id AS group_id
    FROM group_log
    WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
)
SELECT (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_l_user_group_activity,
       (('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_user_id,
       (('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       user_id, group_id,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM p
