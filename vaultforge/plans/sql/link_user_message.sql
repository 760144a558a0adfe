-- Sender-to-message link of known senders.
WITH p AS (
    SELECT DISTINCT message_from AS user_id, message_id AS message_id
    FROM dialogs
    WHERE message_from IN (SELECT id FROM chat_users) AND message_id IN (SELECT message_id FROM dialogs)
)
SELECT (('0x' || substr(md5(CAST(CAST((('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) || '|' || CAST((('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS VARCHAR) AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_l_user_message,
       (('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_user_id,
       (('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_message_id,
       user_id, message_id,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM p
