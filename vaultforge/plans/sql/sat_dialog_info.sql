-- Message satellite, one row per message row with an id.
SELECT (('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_message_id,
       message_id AS message_id,
       message, message_from, message_to,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM dialogs
WHERE message_id IS NOT NULL
