-- Distinct known writers per known group that has messages.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL)
SELECT (('0x' || substr(md5(CAST(d.message_group AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS hk_group_id,
       d.message_group AS group_id,
       count(DISTINCT CASE WHEN d.message_from IN (SELECT id FROM users) THEN d.message_from END) AS cnt_users_in_group_with_messages
FROM dialogs d
WHERE d.message_id IS NOT NULL AND d.message_group IN (SELECT id FROM chat_groups)
GROUP BY d.message_group
