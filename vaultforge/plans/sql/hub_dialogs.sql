-- Messages hub: one row per message id, message 0 included.
SELECT (('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_message_id,
       message_id AS message_id,
       min(message_ts) AS message_ts,
       TIMESTAMP '2022-03-01 00:00:00' AS load_dt, 's3' AS load_src
FROM dialogs
WHERE message_id IS NOT NULL
GROUP BY message_id
