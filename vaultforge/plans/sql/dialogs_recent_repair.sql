-- dialogs with NULL message_type set to '0' from 2021-12-01 on.
SELECT message_id, message_ts, message_from, message_to, message, message_group,
       CASE WHEN message_ts >= TIMESTAMP '2021-12-01 00:00:00' THEN coalesce(message_type, '0') ELSE message_type END AS message_type
FROM dialogs
