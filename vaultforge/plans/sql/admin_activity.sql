-- Messages that known admins wrote and users they added in their own groups.
WITH messages AS (
    SELECT message_id, message_from, message_group FROM dialogs
    UNION ALL SELECT message_id, message_from, message_group FROM admin_dialogs
),
adds AS (
    SELECT group_id, user_id, user_id_from FROM group_log WHERE event = 'add'
    UNION ALL SELECT group_id, user_id, user_id_from FROM admin_group_log WHERE event = 'add'
)
SELECT g.id AS group_id, g.admin_id,
       (SELECT count(DISTINCT m.message_id) FROM messages m WHERE m.message_group = g.id AND m.message_from = g.admin_id) AS messages_written,
       (SELECT count(DISTINCT a.user_id) FROM adds a
        WHERE a.group_id = g.id AND a.user_id_from = g.admin_id AND a.user_id <> g.admin_id
          AND a.user_id IN (SELECT id FROM chat_users)) AS users_added
FROM chat_groups g
WHERE g.admin_id IN (SELECT id FROM chat_users)
