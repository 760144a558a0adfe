-- One profile row per group.
WITH users AS (SELECT DISTINCT id FROM chat_users WHERE id IS NOT NULL),
ev AS (SELECT * FROM group_log WHERE user_id IN (SELECT id FROM users)),
e AS (
    SELECT group_id,
           count(DISTINCT CASE WHEN event = 'add' THEN user_id END) AS joiners,
           count(DISTINCT CASE WHEN event = 'leave' THEN user_id END) AS leavers,
           count(DISTINCT CASE WHEN event = 'add' THEN user_id_from END) AS adders,
           count(*) AS events,
           min(event_datetime) AS first_event,
           max(event_datetime) AS last_event
    FROM ev GROUP BY group_id
),
m AS (
    SELECT message_group AS group_id,
           count(DISTINCT CASE WHEN message_from IN (SELECT id FROM users) THEN message_from END) AS writers,
           count(DISTINCT message_id) AS messages
    FROM dialogs WHERE message_id IS NOT NULL AND message_group IS NOT NULL
    GROUP BY message_group
)
SELECT g.id AS group_id, g.admin_id,
       coalesce(e.joiners, 0) AS joiners, coalesce(e.leavers, 0) AS leavers, coalesce(e.adders, 0) AS adders,
       coalesce(e.events, 0) AS events, e.first_event, e.last_event,
       coalesce(m.writers, 0) AS writers, coalesce(m.messages, 0) AS messages
FROM chat_groups g LEFT JOIN e ON e.group_id = g.id LEFT JOIN m ON m.group_id = g.id
