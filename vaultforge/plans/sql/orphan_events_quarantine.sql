-- Logged events whose user is NULL or unknown or whose group is unknown.
WITH f AS (
    SELECT *,
           (user_id IS NULL OR user_id NOT IN (SELECT id FROM chat_users)) AS bad_user,
           (group_id IS NULL OR group_id NOT IN (SELECT id FROM chat_groups)) AS bad_group
    FROM group_log
)
SELECT group_id, user_id, user_id_from, event, event_datetime,
       CASE WHEN bad_user AND bad_group THEN 'both' WHEN bad_user THEN 'user' ELSE 'group' END AS reason
FROM f
WHERE bad_user OR bad_group
