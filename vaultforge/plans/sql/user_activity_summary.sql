-- One profile row per user.
WITH u AS (SELECT DISTINCT id AS user_id FROM chat_users WHERE id IS NOT NULL),
j AS (
    SELECT user_id, count(DISTINCT group_id) AS groups_joined FROM group_log
    WHERE event = 'add' AND group_id IN (SELECT id FROM chat_groups) GROUP BY user_id
),
s AS (
    SELECT message_from AS user_id, count(DISTINCT message_id) AS sent,
           min(message_ts) AS first_sent, max(message_ts) AS last_sent
    FROM dialogs WHERE message_id IS NOT NULL GROUP BY message_from
),
r AS (
    SELECT message_to AS user_id, count(DISTINCT message_id) AS received
    FROM dialogs WHERE message_id IS NOT NULL GROUP BY message_to
)
SELECT u.user_id, coalesce(j.groups_joined, 0) AS groups_joined, coalesce(s.sent, 0) AS sent,
       coalesce(r.received, 0) AS received, s.first_sent, s.last_sent
FROM u LEFT JOIN j USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN r USING (user_id)
