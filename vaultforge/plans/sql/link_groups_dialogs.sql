-- Message-to-group link of messages in known groups.
WITH p AS (
    SELECT DISTINCT message_id AS message_id, message_group AS group_id
    FROM dialogs
    WHERE message_id IN (SELECT message_id FROM dialogs) AND message_group IN (SELECT id FROM chat_groups)
)
SELECT (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_l_groups_dialogs,
       (('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_message_id,
       (('0x' || substr(md5(CAST(group_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       message_id, group_id,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM p
